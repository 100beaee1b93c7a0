"""Clustering with bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from alertlake.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, ids string"


def vectors(n: int, length: float = 1.0) -> list[tuple]:
    """Overlapping clusters, copies that tie, and rows that can't take part."""
    random = np.random.default_rng(5)
    hubs = random.normal(size=(5, 6))
    rows = [(i, (length * (hubs[i % 5] + 0.7 * random.normal(size=6))).astype(np.float32).tolist())
            for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(20)] + [rows[1]] * 2
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("-inf")] * 6]
    return [(*r, "x", "y") for r in rows + [(n + 50 + i, v) for i, v in enumerate(odd)]]


def brute_force(rows: list[tuple], k: int, rounds: int, scale: int) -> tuple[list[tuple], list]:
    usable = [(i, v) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.floor(scale * np.array([v for _, v in usable], float)).astype(object)
    order = sorted(range(len(x)), key=lambda n: (
        hashlib.sha256(f"1:{usable[n][0]}".encode()).hexdigest(), usable[n][1]))
    centres = [x[n] for n in order[:k]]
    for turn in range(rounds + 1):
        distances = [[((v - c) ** 2).sum() for c in centres] for v in x]
        nearest = [d.index(min(d)) for d in distances]
        for c in range(len(centres) if turn < rounds else 0):
            own = [v for v, n in zip(x, nearest) if n == c]
            centres[c] = sum(own) // len(own) if own else centres[c]
    found = [(i, n, d[n]) for (i, _), n, d in zip(usable, nearest, distances)]
    return sorted(found), [c.tolist() for c in centres]


@pytest.mark.parametrize("n, k, rounds, scale, length", [
    (800, 16, 3, 64, 1), (800, 7, 12, 64, 1), (300, 5, 4, 2, 1), (200, 6, 4, 64, 90_000), (2, 30, 2, 64, 1)])
def test_same_clusters_as_brute_force(spark, n, k, rounds, scale, length):
    rows = vectors(n, length)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    near, centres = centroids.cluster_vectors(frame, k, rounds, scale, width=6)
    want, want_centres = brute_force(rows, k, rounds, scale)
    assert centres.tolist() == want_centres
    assert sorted(map(tuple, near.collect())) == want


def test_few_vectors_are_compared_again():
    random = np.random.default_rng(1)
    hubs = 1000 * random.normal(size=(8, 16))
    x = (hubs[np.arange(4000) % 8] + 50 * random.normal(size=(4000, 16))).astype(np.int32)
    block = centroids.Block.new(x)
    centres = hubs.astype(np.int64)
    block.assign(centres, np.zeros(8))
    assert (block.assign(centres + 1, np.full(8, 8.1)) == 0).all()
    expired = (block.expiry <= 8.1).sum()
    assert expired == 0 and len(np.unique(block.heap)) == len(x)


def test_no_vectors(spark):
    near, centres = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), 4, 2, 64, 6)
    assert near.count() == 0 and len(centres) == 0


def test_components_beyond_exact_sums_are_refused(spark):
    frame = spark.createDataFrame([(1, [1e30] * 6, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="components must lie within"):
        centroids.cluster_vectors(frame, 4, 2, 64, 6)
