"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

One more coordinate gives all vectors of a shard the same length; then the
largest inner product is the smallest distance, and the triangle inequality
holds.  Each tree node splits its vectors by their distance from a vantage
point.  A search skips a side that must lie farther away than the neighbours
found so far.  ``relax`` multiplies that lower bound: 1 keeps the search exact,
larger values skip more.

Shards are dealt by a hash of the id, so equal vectors don't pile up.  The
trees are written to shared storage, and blocks of queries search each of them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.session import fresh_path

LEAF = 256
PASS_BLOCKS = 16  # query blocks that pass by one reading of a tree


class VantagePointTree:
    """A tree over the rows of ``vectors`` with their ``ids``, for up to ``k`` neighbours.

    Of more than ``k`` + 1 equal vectors only the smallest ids are kept: the others
    can't be among anyone's ``k`` nearest, as ties go to smaller ids.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order].astype(np.float64)
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        keep = np.arange(len(ids)) - first <= k
        self.k, self.ids, self.vectors = k, ids[keep], vectors[keep]
        squares = np.square(self.vectors).sum(axis=1)
        self.radius = float(np.sqrt(squares.max()))
        height = np.sqrt(np.maximum(self.radius ** 2 - squares, 0))
        self.points = np.column_stack([self.vectors, height])
        self.root = self._node(np.arange(len(self.ids)), np.random.default_rng(0))

    def _node(self, members: np.ndarray, random: np.random.Generator) -> tuple:
        if len(members) <= LEAF:
            return (members,)
        centre = self.points[random.choice(members)]
        distance = np.linalg.norm(self.points[members] - centre, axis=1)
        half = np.argpartition(distance, len(members) // 2)
        sides = []
        for side in (half[: len(members) // 2], half[len(members) // 2:]):
            reach = distance[side]
            sides.append((reach.min(), reach.max(), self._node(members[side], random)))
        return centre, *sides

    def search(self, query_ids: np.ndarray, queries: np.ndarray,
               relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, id, inner product) of the nearest to each query but itself."""
        queries = queries.astype(np.float64)
        length = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        points = np.column_stack([queries / length * self.radius, np.zeros(len(queries))])
        best = np.full((len(queries), self.k), -np.inf)
        found = np.full((len(queries), self.k), -1)

        def leaf(members: np.ndarray, rows: np.ndarray) -> None:
            # Fast products choose who may be among the best.  Products summed one by one then
            # decide, as those are equal for equal vectors wherever they lie.
            vectors = self.vectors[members]
            near = queries[rows] @ vectors.T
            near[query_ids[rows, None] == self.ids[members]] = -np.inf
            k = min(self.k, len(members))
            entry = np.maximum(best[rows, -1], np.partition(near, -k, axis=1)[:, -k])
            error = 1e-14 * length[rows, 0] * np.sqrt(np.square(vectors).sum(axis=1).max()) * len(vectors.T)
            q, m = np.nonzero((near >= (entry - error)[:, None]) & (near > -np.inf))
            near.fill(-np.inf)
            for part in range(0, len(q), 65_536):
                a, b = q[part:part + 65_536], m[part:part + 65_536]
                near[a, b] = (queries[rows[a]] * vectors[b]).sum(axis=1)
            may = (near > -np.inf).any(axis=1)
            rows, near = rows[may], near[may]
            score = np.concatenate([best[rows], near], axis=1)
            who = np.concatenate([found[rows], np.broadcast_to(members, near.shape)], axis=1)
            order = np.lexsort((np.where(who < 0, np.iinfo(np.int64).max, self.ids[who]), -score))
            top = order[:, : self.k]
            best[rows] = np.take_along_axis(score, top, 1)
            found[rows] = np.take_along_axis(who, top, 1)

        def visit(node: tuple, rows: np.ndarray) -> None:
            if len(node) == 1:
                return leaf(node[0], rows)
            centre, *sides = node
            distance = np.linalg.norm(points[rows] - centre, axis=1)
            bounds = [np.maximum(np.maximum(low - distance, distance - high), 0)
                      for low, high, _ in sides]
            outside_first = bounds[1] < bounds[0]
            for side, first in ((0, ~outside_first), (1, outside_first), (1, ~outside_first),
                                (0, outside_first)):
                # The distance of the k-th found: both ends lie on one sphere.
                cosine = best[rows, -1] / length[rows, 0] / self.radius
                worst = self.radius * np.sqrt(np.maximum(2 - 2 * cosine, 0) + 1e-14)
                go = first & (bounds[side] * relax <= worst + 1e-9 * self.radius)
                if go.any():
                    visit(sides[side][2], rows[go])

        visit(self.root, np.arange(len(queries)))
        query, place = np.nonzero(best > -np.inf)
        near = found[query, place]
        return query, self.ids[near], (queries[query] * self.vectors[near]).sum(axis=1)


def nearest(vectors: DataFrame, is_query, k: int = 20, relax: float = 1.0,
            shard_rows: int = 20_000, block_rows: int = 2_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` vectors with the
    largest inner products for each row that meets the condition ``is_query``.

    Reads ``vec_id`` and ``embedding``, all of one length.  A row is never its own
    neighbour.  Rows without id, without vector, with a null or non-finite component
    or with zeros only take no part.  A repeated id counts once, with its smallest
    vector.  Ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    points = (vectors.select("vec_id", "embedding").where(usable)
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    shards = max(1, ceil(vectors.count() / shard_rows))

    def blocks(rows: DataFrame, name: str, number: int, pack, schema: str) -> DataFrame:
        """One row for each hash group of at most about ``number`` rows, written once."""
        groups = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
        path = fresh_path(spark, f"vantage-{name}s")
        groups.groupBy(name).applyInPandas(pack, schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = VantagePointTree(group["vec_id"].to_numpy(), np.stack(group["embedding"]), k)
        return pd.DataFrame({"shard": group["shard"][:1], "tree": [pickle.dumps(tree)]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        block = group["vec_id"].to_numpy(), np.stack(group["embedding"])
        return pd.DataFrame({"block": group["block"][:1], "queries": [pickle.dumps(block)]})

    trees = blocks(points, "shard", shards, plant, "shard int, tree binary")
    queries = points.where(is_query)
    n_blocks = max(1, ceil(queries.count() / block_rows))
    asked = blocks(queries, "block", n_blocks, gather,
                   "block int, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown = None
        for batch in batches:
            for tree, block in zip(batch.column("tree"), batch.column("queries")):
                if tree.is_valid:
                    grown = pickle.loads(tree.as_py())
                    continue
                ids, rows = pickle.loads(block.as_py())
                query, near, score = grown.search(ids, rows, relax)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(near), pa.array(score)],
                    ["query_id", "vec_id", "score"])

    # A tree comes first and the query blocks pass by it.  Many blocks are dealt to several
    # passes, so that more tasks can share a shard.
    def numbers(end: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(end - 1)))

    passes = ceil(n_blocks / PASS_BLOCKS)
    meetings = trees.select("shard", numbers(passes).alias("pass"), "tree", F.lit(None).alias("queries")).union(
        asked.select(numbers(shards).alias("shard"), F.col("block") % passes, F.lit(None), "queries"))
    near = (meetings.repartition("shard", "pass")
            .sortWithinPartitions("shard", "pass", F.col("tree").isNull()).select("tree", "queries")
            .mapInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
