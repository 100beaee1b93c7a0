"""Clustering vectors around centroids, with heaps of bounds that save most distances.

Each vector has a gap: how much farther than its own centroid the second nearest is.
When centroids move, a vector can only change sides once the movements since have used
up its gap.  So each cluster adds up its drift and keeps its vectors in a heap ordered
by the drift at which their gaps expire.  A round pops the expired ones, compares only
them with all centroids, and adjusts the sums of the clusters by those that moved.

Vectors are whole numbers, so sums and squared distances are exact and the result doesn't
depend on how the rows are spread.  Each task keeps blocks of vectors with their heaps,
which are written to shared storage after every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.session import fresh_path

LIMIT = 1 << 26  # of a component, so that squared distances fit a bigint up to 500 components
STATE = pa.schema([
    ("ids", pa.list_(pa.int64())), ("bytes", pa.int32()), ("vectors", pa.binary()),
    ("clusters", pa.binary()), ("expiry", pa.binary()), ("heap", pa.binary()),
    ("changes", pa.list_(pa.int64()))])
SLACK = 1 + 1e-9  # for the rounding of square roots


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all pairs, as integers."""
    most = max(np.abs(vectors).max(initial=0), np.abs(centres).max(initial=0))
    if vectors.shape[1] * int(most) ** 2 < 1 << 50:  # doubles hold all sums exactly
        x, c = vectors.astype(np.float64), centres.astype(np.float64)
        return (np.square(x).sum(1)[:, None] + np.square(c).sum(1) - 2 * x @ c.T).astype(np.int64)
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centres], axis=1)


class Block:
    """Some vectors with their clusters and, for each cluster, a heap of its vectors.

    ``expiry`` is the drift of its cluster at which a vector has to be compared again.
    All heaps lie in one array of row numbers, ordered by cluster and expiry: a sorted
    array is a heap whose smallest entries can be popped as one slice.
    """

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, expiry: np.ndarray, heap: np.ndarray):
        self.vectors, self.clusters, self.expiry, self.heap = vectors, clusters, expiry, heap

    @classmethod
    def new(cls, vectors: np.ndarray) -> Block:
        """Vectors of no cluster yet, all expired."""
        n = len(vectors)
        return cls(vectors, np.full(n, -1, np.int32), np.full(n, -np.inf), np.arange(n, dtype=np.int32))

    def assign(self, centres: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Move vectors to their nearest centroids (the first, if several are).  Returns the
        changes of all clusters' sums and, as a last component, of their sizes."""
        k, width = centres.shape
        bounds = np.searchsorted(self.clusters[self.heap], np.arange(-1, k + 1))
        popped = [self.heap[: bounds[1]]]
        kept = []
        for cluster, (a, b) in enumerate(zip(bounds[1:-1], bounds[2:])):
            own = self.heap[a:b]
            expired = np.searchsorted(self.expiry[own], drift[cluster], side="right")
            popped.append(own[:expired])
            kept.append(own[expired:])
        rows = np.concatenate(popped)
        changes = np.zeros((k, width + 1), np.int64)
        if not len(rows):
            return changes
        vectors = self.vectors[rows].astype(np.int64)
        distance = squared_distances(vectors, centres)
        nearest = distance.argmin(axis=1).astype(np.int32)
        own = np.sqrt(distance[np.arange(len(rows)), nearest])
        distance[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
        gap = np.sqrt(distance.min(axis=1)) / SLACK - own * SLACK if k > 1 else np.inf
        before = self.clusters[rows]
        moved = before != nearest
        counted = np.column_stack([vectors, np.ones(len(rows), np.int64)])[moved]
        np.add.at(changes, nearest[moved], counted)
        old = before[moved] >= 0
        np.subtract.at(changes, before[moved][old], counted[old])
        self.clusters, self.expiry = self.clusters.copy(), self.expiry.copy()
        self.clusters[rows], self.expiry[rows] = nearest, drift[nearest] + gap
        heaps = []
        for cluster, stay in enumerate(kept):
            new = rows[nearest == cluster]
            new = new[np.argsort(self.expiry[new])]
            heaps.append(np.insert(stay, np.searchsorted(self.expiry[stay], self.expiry[new]), new))
        self.heap = np.concatenate(heaps)
        return changes


    def row(self, ids: pa.Array, changes: np.ndarray) -> pa.RecordBatch:
        """The block as one row, with the changes of its last assignment."""
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([self.vectors.dtype.itemsize], pa.int32()),
            *(pa.array([a.tobytes()], pa.binary())
              for a in (self.vectors, self.clusters, self.expiry, self.heap)),
            pa.array([changes.ravel().tolist()], pa.list_(pa.int64()))], schema=STATE)

    @classmethod
    def read(cls, row: dict, width: int) -> Block:
        vectors = np.frombuffer(row["vectors"], f"<i{row['bytes']}").reshape(-1, width)
        return cls(vectors, np.frombuffer(row["clusters"], np.int32),
                   np.frombuffer(row["expiry"], np.float64), np.frombuffer(row["heap"], np.int32))


def _whole(embeddings: pa.Array, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of each component, in the narrowest integers that hold all."""
    x = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = np.floor(scale * x)
    most = np.abs(x).max(initial=0)
    if most > LIMIT:
        raise ValueError(f"components must lie within {LIMIT / scale:g}")
    return x.astype(next(t for t in (np.int8, np.int16, np.int32) if most <= np.iinfo(t).max))


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, scale: int, width: int,
                    seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` to its centroid for each row, and the
    centroids.  Distances are between components times ``scale``, rounded down.

    Reads ``vec_id`` and ``embedding``.  Only rows with exactly ``width`` components, none of
    them null or not finite, take part.  Clustering starts at the ``k`` vectors whose ids have
    the smallest SHA-256 after ``seed`` and a colon; rows without an id come last.  Of fewer
    than ``k`` vectors each starts a cluster.  Ties go to the cluster of the smaller number.
    Repeated rows count as often as they are there.  A cluster that loses all vectors keeps
    its centroid.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("bigint"), "embedding")
            .where((F.size("embedding") == width) & finite))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(F.asc_nulls_last(draw), "embedding").limit(k).select("embedding").toArrow()
    centres = _whole(start.column(0).combine_chunks(), scale, width).astype(np.int64)
    k = len(centres)
    if not k:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centres

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                block = Block.new(_whole(batch.column("embedding"), scale, width))
                yield block.row(batch.column("vec_id"), block.assign(centres, np.zeros(k)))

    def again(centres: np.ndarray, drift: np.ndarray):
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                    block = Block.read(row, width)
                    yield block.row(batch.column("ids")[i].values, block.assign(centres, drift))
        return assigned

    schema = ("ids array<bigint>, bytes int, vectors binary, clusters binary, expiry binary,"
              " heap binary, changes array<bigint>")
    state = rows.mapInArrow(first, schema)
    sums, drift = np.zeros((k, width + 1), np.int64), np.zeros(k)
    for turn in range(rounds + 1):
        path = fresh_path(spark, "clustered-vectors")
        state.write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        if turn == rounds:
            break
        changes = state.select(F.posexplode("changes")).groupBy("pos").agg(F.sum("col"))
        for place, change in changes.collect():  # one for each component of a centroid
            sums.flat[place] += change
        sizes = sums[:, -1:]
        new = np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centres)
        step = np.sqrt(np.square((new - centres).astype(np.float64)).sum(axis=1)) * SLACK
        others = [np.delete(step, c).max(initial=0) for c in range(k)]
        centres, drift = new, drift + step + others
        state = state.mapInArrow(again(centres, drift), schema)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                block = Block.read(row, width)
                distance = np.square(block.vectors - centres[block.clusters]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(block.clusters), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    near = state.select("ids", "bytes", "vectors", "clusters", "expiry", "heap").mapInArrow(
        measured, "vec_id bigint, cluster int, distance bigint")
    return near, centres
