"""Interleaving sources so that every stretch of the corpus has the target mixture.

The rows of each source form blocks of equal size, and Pfair scheduling gives each block
a slot.  Block j of a source with share w of the slots is released at slot j / w, rounded
down, and due before slot (j + 1) / w, rounded up; of the released blocks the one with the
earliest deadline goes first.  So no source is ever a whole block ahead of its share or
behind it.

The corpus ends when the last source has been read in full; sources that end
earlier are read again.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import ceil, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 500_000  # blocks grow with the corpus, so that about this many are scheduled at most
PARTS = 65_536  # hash parts that are numbered and placed by themselves, dealt to sources by size
RUN = 4096  # passes that are listed at once
STRETCH = 256  # slots of a source that are looked up in one array


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks.  Slots may stay empty once a source has ended."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("weights must be above 0")
    unit = lcm(*(w.denominator for w in exact.values()))
    shares = {s: int(w * unit) for s, w in exact.items()}
    total = sum(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in weights}
    coming = [(0, s) for s, n in sorted(blocks.items()) if n]
    ready: list[tuple[int, str]] = []
    now = 0
    while coming or ready:
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            _, source = heapq.heappop(coming)
            due = -(-(len(slots[source]) + 1) * total // shares[source])
            heapq.heappush(ready, (due, source))
        _, source = heapq.heappop(ready)
        slots[source].append(now)
        if len(slots[source]) < blocks[source]:
            heapq.heappush(coming, (len(slots[source]) * total // shares[source], source))
        now += 1
    return slots


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.8,
                block_rows: int = 64, max_passes: int | None = None) -> DataFrame:
    """All rows of ``docs`` in mixed order, each as a struct ``row`` beside a struct ``mix``.

    ``mix`` holds ``position``, ``block`` (the slot), ``pass`` (0 when the row is
    read for the first time) and ``source``.  Every row is in the result at least
    once.  Output partitions follow the schedule and are sorted by position, so
    written files are in mixed order; a part of a source is never split over two.

    Reads ``doc_id`` and ``source``; a null source counts as the empty name.
    Without ``weights`` a source counts by its rows to the power ``flatten``, so
    small sources are seen more often than their size; sources that ``weights``
    leaves out get the smallest weight in it.  Small sources are read as often as their
    weight asks.  Only if ``max_passes`` is given, a source that was read so many times
    ends early, and its later slots stay empty.  The number of sources must fit the
    driver; rows are never gathered by source.  Blocks hold ``block_rows`` rows, or more where
    that would make over ``SLOTS`` blocks.
    """
    name = F.coalesce(F.col("source"), F.lit("")).alias("_source")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("_cell")
    counts = docs.select(name, cell).groupBy("_source", "_cell").agg(
        F.count(F.lit(1)).alias("_rows"))
    rows = {r[0]: r[1] for r in counts.groupBy("_source").agg(F.sum("_rows")).collect()}
    if weights:
        weights = {s: weights.get(s, min(weights.values())) for s in rows}
    else:
        weights = {s: n ** flatten for s, n in rows.items()}
    length = max((n / Fraction(weights[s]) for s, n in rows.items()), default=0)
    total = sum(rows.values())
    wanted = {s: ceil(length * Fraction(weights[s])) for s in rows}
    if max_passes is not None:
        wanted = {s: min(n, max_passes * rows[s]) for s, n in wanted.items()}
    block_rows = max(block_rows, ceil(sum(wanted.values()) / SLOTS))
    slots = schedule(weights, {s: ceil(n / block_rows) for s, n in wanted.items()})
    slots = F.broadcast(docs.sparkSession.createDataFrame(  # SLOTS numbers and one row for each source
        [(s, at // STRETCH, own[at:at + STRETCH]) for s, own in slots.items()
         for at in range(0, len(own), STRETCH)],
        "_source string, _stretch bigint, _slots array<int>"))
    sources = F.broadcast(docs.sparkSession.createDataFrame(  # one row for each source
        [(s, n, wanted[s], max(1, PARTS * n // total)) for s, n in sorted(rows.items())],
        "_source string, _size bigint, _wanted bigint, _parts bigint"))
    part = F.floor(F.col("_cell") * F.col("_parts") / PARTS).cast("int").alias("_part")

    def with_slot(rows: DataFrame, number: Column, name: str) -> DataFrame:
        block = F.floor(number / block_rows)
        rows = rows.withColumn("_block", block % STRETCH).withColumn(
            "_stretch", F.floor(block / STRETCH))
        slot = F.get("_slots", F.col("_block").cast("int")).alias(name)
        return rows.join(slots, ["_source", "_stretch"]).select(
            *(c for c in rows.columns if c not in ("_block", "_stretch")), slot)

    # The parts of a source follow one another; each is numbered by itself.
    before = F.sum("_rows").over(Window.partitionBy("_source").orderBy("_part")) - F.col("_rows")
    parts = counts.join(sources, "_source").groupBy("_source", part).agg(F.sum("_rows").alias("_rows"))
    starts = parts.select("_source", "_part", before.alias("_before"))  # PARTS and one for each source

    # Each row is repeated where it is read, in runs so that no list of passes gets long.
    last = (F.ceil((F.col("_wanted") - F.col("_before")) / F.col("_size")) - 1).cast("int")
    run = F.sequence("_run", F.least(F.col("_run") + (RUN - 1), "_last"))
    near = (docs.select(F.struct("*").alias("_row"), name, cell).join(sources, "_source")
            .select("*", part).join(F.broadcast(starts), ["_source", "_part"])
            .withColumn("_last", last)
            .withColumn("_run", F.explode(F.sequence(F.lit(0), "_last", F.lit(RUN))))
            .withColumn("_pass", F.explode(run))
            .withColumn("_first", F.col("_before") + F.col("_pass") * F.col("_size")))
    near = (with_slot(near, F.col("_first"), "_zone")
            .select("_row", "_source", "_part", "_pass", "_first", "_zone").repartitionByRange("_zone"))
    order = (Window.partitionBy("_zone", "_source", "_part", "_pass")
             .orderBy(F.xxhash64("_row.doc_id"), "_row.doc_id"))
    placed = (near.withColumn("_number", F.col("_first") + F.row_number().over(order) - 1)
              .join(sources, "_source")
              .where(F.col("_number") < F.col("_wanted")))
    placed = with_slot(placed, F.col("_number"), "_slot")
    mix = F.struct((F.col("_slot") * block_rows + F.col("_number") % block_rows).alias("position"),
                   F.col("_slot").alias("block"), F.col("_pass").alias("pass"),
                   F.col("_source").alias("source"))
    return placed.select(F.col("_row").alias("row"), mix.alias("mix")).sortWithinPartitions("mix.position")
