"""Exact and near duplicates against plain Python over all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from alertlake.llm import radix_dedup, simhash
from tests.llm.rows import SCHEMA, documents, frame, with_repeats


def test_exact_duplicates(spark):
    rows = with_repeats(documents())
    found = radix_dedup.mark_duplicates(frame(spark, rows)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        want.update((i, keep, len(ids), digest) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_duplicates_returns_whole_rows(spark):
    rows = with_repeats(documents())
    docs = frame(spark, rows)
    found = radix_dedup.drop_duplicates(docs)
    assert found.columns == docs.columns
    found = list(map(tuple, found.collect()))
    assert set(found) <= set(rows)
    assert sorted(r[1] or "" for r in found) == sorted({r[1] or "" for r in rows})


def test_long_shared_beginnings_are_told_apart():
    texts = [b"a" * 9000 + bytes([i % 3]) * 2 for i in range(9)] + [b"a" * 9000, b"", b""]
    groups = sorted(map(sorted, radix_dedup.equal_texts(texts)))
    assert groups == [[0, 3, 6], [1, 4, 7], [2, 5, 8], [9], [10, 11]]


def _fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: list[int], max_bits: int) -> list[int]:
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates(spark):
    rows = with_repeats(documents())
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    prints = [_fingerprint(r[1] or "") for r in rows]
    smallest = defaultdict(lambda: 10**9)
    labels = _components(prints, 3)
    for row, label in zip(rows, labels):
        smallest[label] = min(smallest[label], 10**9 if row[0] is None else row[0])
    want = Counter((r[0], p, smallest[c]) for r, p, c in zip(rows, prints, labels))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == want


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_links_connect_what_is_near(spark, max_bits):
    """Chains and a dense group that is longer than the lists compared pair by pair."""
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(50)}
    for start in list(prints)[:5]:
        for _ in range(60):
            start ^= sum({1 << pick.randrange(64) for _ in range(pick.randint(1, 5))})
            prints.add(start)
    centre = pick.getrandbits(64)
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(16) for b in range(16)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints],
                                 "fingerprint bigint")
    links = simhash.fingerprint_links(rows, max_bits).collect()
    place = {p: i for i, p in enumerate(prints)}
    label = list(range(len(prints)))
    for a, b in links:
        a, b = a % 2**64, b % 2**64
        assert max_bits or a == b
        old, new = label[place[a]], label[place[b]]
        label = [new if x == old else x for x in label]
    want = _components(prints, max_bits)
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_every_guaranteed_match_has_a_key():
    for shared in range(1, 9):
        sets = simhash.key_sets(shared)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert radix_dedup.mark_duplicates(none).count() == 0
    assert radix_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
