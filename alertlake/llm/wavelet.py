"""Token ids in compressed shard files that can be searched without decoding.

A wavelet matrix keeps a sequence of ids as bit planes, highest bit first.
After each plane the ids with a 0 there move before those with a 1, in stable
order.  With counts of ones every ``BLOCK`` bits, reading the id at a position,
counting an id up to a position and finding its n-th place all take one step
per plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.llm.tokens import encoded_parts

BLOCK = 512
SEGMENT_BYTES = 8 << 20  # of text in one wavelet matrix
SCHEMA = ("shard int, first bigint, n_tokens bigint, doc_ids array<bigint>, "
          "doc_lengths array<int>, planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """``planes``: packed bits, highest first.  ``ones``: the number of 1 bits before
    each block of a plane, and at last in all of it."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, np.uint32) for o in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        planes, ones = [], []
        for level in reversed(range(width)):
            bits = (ids >> np.uint32(level) & np.uint32(1)).astype(bool)
            packed = np.packbits(bits)
            by_byte = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8))))
            by_block = by_byte.reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(by_block)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(len(ids), planes, ones)

    def _ones_before(self, level: int, at: int) -> int:
        block = at // BLOCK
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level][start: at // 8 + 1])
        return int(self.ones[level][block]) + int(bits[: at - block * BLOCK].sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level in range(len(self.planes)):
            bit, before = self._bit(level, at), self._ones_before(level, at)
            value = value << 1 | bit
            at = self.size - int(self.ones[level][-1]) + before if bit else at - before
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        low, high, width = 0, end, len(self.planes)
        if token >> width:
            return 0, 0
        for level in range(width):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            zeros = self.size - int(self.ones[level][-1])
            one = token >> (width - 1 - level) & 1
            low, high = (zeros + a, zeros + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def find(self, token: int, n: int) -> int:
        """The position of occurrence ``n`` (from 0) of ``token``."""
        low, high = self._range(token, self.size)
        if not 0 <= n < high - low:
            raise IndexError(n)
        at = low + n
        for level in reversed(range(len(self.planes))):
            zeros = self.size - int(self.ones[level][-1])
            at = self._select(level, at - zeros, 1) if at >= zeros else self._select(level, at, 0)
        return at

    def _select(self, level: int, n: int, bit: int) -> int:
        """The position of the ``n``-th (from 0) bit of this kind."""
        ones = self.ones[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before[:-1], n, side="right")) - 1
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level][start: start + BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def decode(self) -> np.ndarray:
        """All ids, undoing the moves from the last plane up."""
        ids = np.zeros(self.size, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.size).astype(bool)
            zeros = self.size - int(np.count_nonzero(bits))
            moved = np.empty_like(ids)
            moved[~bits] = ids[:zeros]
            moved[bits] = ids[zeros:] | np.uint32(1 << shift)
            ids = moved
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of all documents to ``path``, in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text``.  Each range of ids becomes one compressed
    Parquet file, the shard; its rows are segments with a wavelet matrix each,
    so memory stays bounded however large a shard is.  ``end_id`` follows every
    document; a null text has only that.  Rows without ``doc_id`` come first.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for doc_ids, ids, starts in encoded_parts(
                batches, tokenizer_path, end_id, SEGMENT_BYTES):
            matrix = WaveletMatrix.build(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "first": first, "n_tokens": len(ids),
                "doc_ids": doc_ids.to_pylist(),
                "doc_lengths": np.diff(starts).tolist(),
                "planes": [p.tobytes() for p in matrix.planes],
                "ones": [o.tobytes() for o in matrix.ones],
            }], pa.schema([
                ("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())),
                ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]))
            first += len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (the number of ids of
    all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.schema(SCHEMA).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = batch.slice(row, 1).to_pylist()[0]
                ids = WaveletMatrix(r["n_tokens"], r["planes"], r["ones"]).decode()
                ends = np.cumsum(np.array(r["doc_lengths"], np.int64))
                begins = ends - r["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(r["doc_ids"], pa.int64()), pa.array(begins + r["start"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    # One row per shard file, so the table of their starts stays small.
    return (files.join(F.broadcast(shards), "shard")
            .select((F.col("before") + F.col("first")).alias("start"), "n_tokens", "doc_ids",
                    "doc_lengths", "planes", "ones")
            .mapInArrow(documents, "doc_id bigint, start bigint, ids binary"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of a token in the files: ``doc_id`` and ``position`` in the document's ids.

    The bit planes lead to the places; no ids are decoded.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                matrix = WaveletMatrix(r["n_tokens"], r["planes"], r["ones"])
                at = np.array([matrix.find(token, n) for n in range(matrix.count(token))], np.int64)
                ends = np.cumsum(np.array(r["doc_lengths"], np.int64))
                doc = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays([
                    pa.array(r["doc_ids"], pa.int64()).take(pa.array(doc)),
                    pa.array(at - (ends[doc] - np.array(r["doc_lengths"])[doc]))], ["doc_id", "position"])

    return (spark.read.schema(SCHEMA).parquet(path)
            .select("n_tokens", "doc_ids", "doc_lengths", "planes", "ones")
            .mapInArrow(places, "doc_id bigint, position bigint"))
