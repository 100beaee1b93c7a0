"""Guarded publishing, raw fields, JSON landings and cache replays."""

from __future__ import annotations

import json
import random

import pytest

from alertlake.operators.events import StoreIntegrityError
from alertlake.operators.replay import count_hits
from alertlake.plans import events
from alertlake.plans.cache import cache_policy_replay
from alertlake.sources.landing import load_json_landing
from alertlake.sources.store import EventStore, VersionedTable
from alertlake.sources.tables import Tables
from tests.conftest import data_dir


def test_a_bad_version_is_never_seen(spark, tmp_path):
    stored = Tables(spark, data_dir("sf0.001")).incidents
    store = VersionedTable(spark, f"{tmp_path}/s")
    with pytest.raises(StoreIntegrityError):
        events.publish_store(stored.unionByName(stored), store)
    assert store.current_path() is None
    events.publish_store(stored, store)
    with pytest.raises(StoreIntegrityError):
        events.publish_store(stored.unionByName(stored), store)
    assert store.read().count() == stored.count()
    events.publish_store(stored.limit(3), store)
    assert store.read().count() == 3


def test_a_store_belongs_to_one_stream(spark, tmp_path):
    store = EventStore(spark, f"{tmp_path}/s")
    store.claim("a")
    store.claim("a")
    with pytest.raises(RuntimeError):
        store.claim("b")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_raw_fields(spark, name):
    found = events.backfill_raw_fields(spark, data_dir(name)).collect()
    assert len(found) == Tables(spark, data_dir(name)).incidents.count()
    for r in found:
        raw = json.loads(r.raw_data)
        whole = lambda m: raw.get(m) if type(raw.get(m)) is int else None
        assert (r.reliability, r.confidence, r.report_rating, r.road_type) == (
            whole("reliability"), whole("confidence"), whole("reportRating"), whole("roadType"))
        assert (r.published_at is None) == (whole("pubMillis") is None)
        text = raw.get("reportDescription")
        assert r.description == (text if isinstance(text, str) else None)


def test_json_landing(spark, tmp_path):
    """Made-up lines: whole ones, a repeated one, a cut one and one without a sector."""
    good = [{"fetched_at": f"2026-03-02T10:0{i}:00.000001Z", "tile_order": i, "http_status": 200,
             "body": body, "landed_at": "2026-03-02T11:00:00.5Z"[:19] + ".500000Z"}
            for i, body in enumerate(['{"alerts": []}', "", "<p>é</p>"])]
    lines = [json.dumps(g) for g in [*good, good[0]]]
    broken = [lines[0][:40], json.dumps({"fetched_at": good[0]["fetched_at"]}), lines[1] + "{}", "7"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join(lines + broken), encoding="utf-8")
    for _ in range(2):
        table = load_json_landing(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/q")
        rows = sorted((r.tile_order, r.body, r.fetched_at.microsecond, r.landed_at.microsecond)
                      for r in table.collect())
        assert rows == [(i, g["body"], 1, 500_000) for i, g in enumerate(good)]
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/q").collect()) == sorted(broken)


def _plain_hits(keys, sizes, room, policy):
    """A list of [uses, time, key, size], searched from end to end."""
    held, hits = [], 0
    for now, (key, size) in enumerate(zip(keys, sizes)):
        own = next((h for h in held if h[2] == key), None)
        if key is None:
            continue
        if own:
            hits += 1
            if policy == "LFU":
                own[:2] = own[0] + 1, now
        elif size is not None and size <= room:
            while sum(h[3] for h in held) + size > room:
                held.remove(min(held))
            held.append([1, now, key, size])
    return hits


@pytest.mark.parametrize("policy", ["FIFO", "LFU"])
def test_replay_matches_a_plain_cache(policy):
    pick = random.Random(3)
    size_of = {str(k): pick.choice([None, 5, 20, 70, 120]) for k in range(30)}
    keys = [pick.choice([None, *(str(min(29, int(pick.expovariate(0.1)))) for _ in range(9))])
            for _ in range(2000)]
    sizes = [size_of.get(k) for k in keys]
    assert count_hits(keys, sizes, 100, policy) == _plain_hits(keys, sizes, 100, policy) > 0


def test_replay_covers_all_requests(spark):
    root = data_dir("sf0.01")
    total = Tables(spark, root).requests.select("request_id").distinct().count()
    found = cache_policy_replay(spark, root).collect()
    assert {(r.policy, r.usable_bytes) for r in found} == {
        (p, b) for p in ("FIFO", "LFU") for b in (25_600, 162_000)}
    assert sum(r.requests for r in found) == 4 * total


def test_ingesting_a_landing_again_appends_nothing(spark, tmp_path):
    from alertlake.plans.feed import feed_ingest_batch
    counts = [feed_ingest_batch(spark, data_dir("sf0.001"), f"{tmp_path}/s").count() for _ in range(2)]
    assert counts[0] > 0 and counts[1] == 0
