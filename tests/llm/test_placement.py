"""Sharding and mixing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alertlake.llm import mixing, ring
from tests.llm.rows import SCHEMA, documents, frame, with_repeats


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_hold_every_row_once_and_evenly(spark, shards):
    rows = with_repeats(documents())
    found = ring.assign_shards(frame(spark, rows), shards).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode()))
                   for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_one_more_shard_moves_few_keys(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'x' text")
    before, after = ({r.doc_id: r.shard for r in ring.assign_shards(docs, n).collect()}
                     for n in (24, 25))
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.5 * len(before)


def test_overflow_goes_on_clockwise():
    nodes = [(2, 0), (5, 1), (9, 2)]
    placed = ring.place({1: 4, 4: 1, 9: 2, 10: 1}, nodes, {0: 3, 1: 3, 2: 2})
    assert sorted(placed) == [(1, 0, 3), (1, 1, 1), (4, 1, 1), (9, 2, 2), (10, 1, 1)]


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {"a": 0.97, "b": 0.03},
                                     {str(i): i + 1 for i in range(60)},
                                     dict(zip("abcdefg", [1, 20, 17, 15, 14, 18, 171])),
                                     {str(i): 1 if i else 1000 for i in range(2000)}])
def test_each_source_stays_within_one_block_of_its_share(weights):
    total, length = sum(weights.values()), 10_000
    slots = mixing.schedule(weights, {s: int(length * w / total) + 2 for s, w in weights.items()})
    found = sorted((at, s) for s, own in slots.items() for at in own if at < length)
    assert [at for at, _ in found] == list(range(length))
    done = Counter()
    for at, source in found:  # a source deviates most just before and just after one of its blocks
        share = weights[source] / total
        assert abs(done[source] - share * at) < 1
        done[source] += 1
        assert abs(done[source] - share * (at + 1)) < 1
    assert all(abs(done[s] - w / total * length) < 1 for s, w in weights.items())


def test_blocks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 50)
    docs = spark.range(6000).selectExpr("id doc_id", "if(id < 4800, 'a', 'b') source")
    found = mixing.mix_sources(docs, {"a": 4, "b": 1}, block_rows=8).select("row.doc_id", "mix.*").collect()
    assert Counter(r.position for r in found) == Counter(range(6000))
    assert max(r.block for r in found) == 49


def test_a_large_source_keeps_its_weight_among_two_thousand(spark):
    docs = spark.range(12_000).selectExpr(
        "id doc_id", "if(id < 4000, 'big', concat('s', id % 2000)) source")
    weights = {"big": 1000} | {f"s{i}": 1 for i in range(2000)}
    found = mixing.mix_sources(docs, weights, block_rows=1).select("row.doc_id", "mix.*").collect()
    assert {r.doc_id for r in found} == set(range(12_000))
    assert len(found) == 12_000
    for end in (3000, 6000, 12_000):
        assert abs(sum(r.source == "big" and r.position < end for r in found) - end / 3) < 2


def test_mixing_keeps_all_rows_in_scheduled_order(spark, tmp_path):
    rows = [(i, "t", "en", "big" if i % 3 else f"s{i % 5}", 1, None, None) for i in range(6000)]
    weights = {"big": 4, "s0": 2, "s1": 1, "s2": 1, "s3": 1, "s4": 1}
    mixing.mix_sources(frame(spark, rows), weights, block_rows=8).write.parquet(f"{tmp_path}/m")
    found = spark.read.parquet(f"{tmp_path}/m").orderBy("mix.position").collect()
    first = Counter(r.row.doc_id for r in found if r.mix["pass"] == 0)
    assert first == Counter(range(6000))
    assert all(tuple(r.row) == rows[r.row.doc_id] for r in found)
    assert len({r.mix.position for r in found}) == len(found)
    done = Counter()
    for n, r in enumerate(found, 1):
        done[r.mix.source] += 1
        assert all(abs(done[s] - n * w / 10) <= 8 for s, w in weights.items())


def test_a_tiny_source_is_not_read_without_end(spark):
    rows = [(i, "t", "en", "big" if i else "tiny", 1, None, None) for i in range(3000)]
    found = mixing.mix_sources(frame(spark, rows), {"big": 1, "tiny": 1}, block_rows=8, max_passes=5)
    assert Counter(r.row.doc_id for r in found.collect()) == Counter([*range(3000), 0, 0, 0, 0])


def test_a_small_source_keeps_its_weight_to_the_end(spark):
    docs = spark.range(20_001).selectExpr("id doc_id", "if(id = 0, 'tiny', 'big') source")
    found = mixing.mix_sources(docs, {"big": 4, "tiny": 1}, block_rows=1).select("row.*", "mix.*").collect()
    assert Counter(r.doc_id for r in found) == Counter({0: 5000} | {i: 1 for i in range(1, 20_001)})
    assert {r.position for r in found} == set(range(25_000))
    tiny = sorted((r.position, r["pass"]) for r in found if r.doc_id == 0)
    assert all(abs(at / 5 - n) < 1 and n == done for n, (at, done) in enumerate(tiny))


def test_mixing_odd_rows(spark):
    rows = with_repeats(documents())
    found = mixing.mix_sources(frame(spark, rows)).collect()
    assert Counter(tuple(r.row) for r in found if r.mix["pass"] == 0) == Counter(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ring.assign_shards(none, 24).count() == 0
    assert mixing.mix_sources(none).count() == 0
