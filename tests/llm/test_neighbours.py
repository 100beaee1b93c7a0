"""Vantage-point trees against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlake.llm import vptree

SCHEMA = "vec_id bigint, embedding array<float>, rank string, score string"


def vectors(n: int) -> list[tuple]:
    """Clustered vectors of different lengths, many of them equal, and unusable ones."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.4 * random.normal(size=12)).astype(np.float32).tolist())
            for i in range(n)]
    rows += [(n + i, rows[1][1]) for i in range(60)]
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(n + 100 + i, v) for i, v in enumerate(odd)] + [(None, rows[2][1]), rows[0]]
    return [(*r, "x", "y") for r in rows]


def brute_force(rows: list[tuple], k: int) -> dict[int, list[int]]:
    usable = {i: np.array(v, float) for i, v, *_ in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids, x = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)])
    scores = (x[:, None, :] * x[None]).sum(axis=2)
    return {int(q): [int(i) for i in ids[np.lexsort((ids, -scores[n]))] if i != q][:k]
            for n, q in enumerate(ids) if q % 20 == 0}


@pytest.mark.parametrize("n", [3, 1500])
def test_exact_search(spark, n):
    rows = vectors(n)
    found = vptree.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0,
                           shard_rows=400, block_rows=30).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(got[r.query_id])
    assert got == brute_force(rows, 20)


@pytest.mark.parametrize("factor", [1e3, 1e12])
def test_one_vector_much_longer_than_the_rest(spark, factor):
    rows = vectors(900)
    rows[40] = (40, [factor * x for x in rows[40][1]], "x", "y")
    found = vptree.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, shard_rows=400)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute_force(rows, 20)


def test_relaxed_search_keeps_most_neighbours(spark):
    rows = vectors(1500)
    found = vptree.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0,
                           relax=1.3, shard_rows=800).collect()
    want = {(q, i) for q, near in brute_force(rows, 20).items() for i in near}
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_empty_table(spark):
    assert vptree.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
