"""Sharding with a consistent-hash ring of virtual nodes and bounded loads.

Keys and virtual nodes hash to cells of a ring.  A key belongs to the first
node at or after its cell.  A shard takes rows only up to its capacity; the
others continue clockwise to the next node with room.  The capacities add up
to the number of rows, so shard sizes differ by one row at most, while most
keys stay with their first node when a shard joins or leaves.

Which rows overflow is planned on counts per cell: the driver sees at most
``2 ** CELL_BITS`` numbers, and rows are only ranked within their own cell.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14


def virtual_nodes(shards: int, replicas: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(name: str) -> int:
        digest = blake2b(name.encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - CELL_BITS)

    return sorted((cell(f"shard {s} node {r}"), s) for s in range(shards) for r in range(replicas))


def place(counts: dict[int, int], nodes: list[tuple[int, int]],
          room: dict[int, int]) -> list[tuple[int, int, int]]:
    """(cell, shard, rows): where the rows of each cell go.

    All cells first ask the nearest node clockwise; what a full shard refuses
    asks the next node in the following turn.  ``room`` must hold all rows.
    """
    room, waiting, at = dict(room), [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        waiting.append((cell, counts[cell], at))
    placed: Counter[tuple[int, int]] = Counter()
    while waiting:
        refused = []
        for cell, rows, node in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(rows, room[shard])
            room[shard] -= taken
            placed[cell, shard] += taken
            if rows > taken:
                refused.append((cell, rows - taken, node + 1))
        waiting = refused
    return [(cell, shard, rows) for (cell, shard), rows in placed.items() if rows]


def assign_shards(docs: DataFrame, shards: int, replicas: int = 64) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.

    Reads ``doc_id`` and ``text``.  Rows without ``doc_id`` are placed by their
    text.  Repeated rows get slots of their own.  No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32")))
    cell = F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")
    rows = rows.select("*", cell.alias("cell"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    least, more = divmod(sum(counts.values()), shards)
    room = {s: least + (s < more) for s in range(shards)}
    slots, ranks, pieces = Counter(), Counter(), []
    for cell_, shard, n in place(counts, virtual_nodes(shards, replicas), room):
        pieces.append((cell_, shard, ranks[cell_], ranks[cell_] + n, slots[shard] - ranks[cell_]))
        ranks[cell_] += n
        slots[shard] += n
    plan = docs.sparkSession.createDataFrame(
        pieces, "cell int, shard int, first bigint, last bigint, shift bigint")
    order = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - F.lit(1))
    # At most a few pieces for each of the ring's cells.
    return (ranked.join(F.broadcast(plan), "cell")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("rank") + F.col("shift")).alias("slot")))
