"""Cache contents rebuilt from the put and request logs under byte budgets.

The cache service kept items in memory under a byte budget per workload,
evicting by insertion order (FIFO) or by access frequency (LFU).  Here the
same questions are answered over whole logs:

* ``upsert_latest`` compacts the put log to one current entry per key;
* ``retain`` flags the entries a policy keeps: entries are ordered by the
  policy (newest first, or most used first) and kept while the running byte
  total fits the usable budget;
* lookups and backfills join requests against that snapshot.

Values reach hundreds of kilobytes.  Sizes are taken where the rows are read,
and everything but the values themselves is worked out on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.text import item_size, utf8_len
from alertlake.functions.time import utc_date
from alertlake.operators.events import event_doc
from alertlake.operators.ordering import running_total
from alertlake.session import cut_lineage

FIFO, LFU = "FIFO", "LFU"


def distinct_writes(writes: DataFrame) -> DataFrame:
    return writes.dropDuplicates(["seq"])


def _budgeted(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Attach policy and budget; usable bytes = max_bytes * fill_pct / 100."""
    b = budgets.select("workload", "policy", "max_bytes", "fill_pct")
    return df.join(b, "workload", "left")


def _fits(size) -> Column:
    """size <= max_bytes * fill_pct / 100, compared exactly in integers."""
    return size * 100 <= F.col("max_bytes") * F.col("fill_pct")


def usable_bytes():
    return F.floor(F.col("max_bytes") * F.col("fill_pct") / 100).cast("bigint")


def sized_writes(writes: DataFrame) -> DataFrame:
    """Distinct writes without their values but with ``size``: the logged size, else the
    bytes of key plus value."""
    size = item_size(F.col("size_bytes"), F.col("item_key"), F.col("value"))
    return distinct_writes(writes.select("seq", "workload", "item_key", size.alias("size")))


def reject_oversize(writes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Writes larger than their workload's usable budget on their own."""
    return (_budgeted(sized_writes(writes), budgets)
            .where(F.col("max_bytes").isNotNull() & ~_fits(F.col("size")))
            .select("seq", "workload", "item_key", F.col("size").alias("size_bytes"),
                    usable_bytes().alias("usable_bytes")))


def current_entries(writes: DataFrame, budgets: DataFrame) -> DataFrame:
    """One entry per (workload, key) without its value: last size and first seq.

    Oversize writes are set aside first.  The aggregate combines partially in
    each map task, so a key written very often never gathers in one task.
    """
    fitting = (_budgeted(sized_writes(writes), budgets)
               .where(F.col("max_bytes").isNull() | _fits(F.col("size"))))
    return (fitting.groupBy("workload", "item_key")
            .agg(F.max_by("size", "seq").alias("size_bytes"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("puts")))


def with_values(entries: DataFrame, writes: DataFrame) -> DataFrame:
    """Add the ``value`` that each entry's last write holds."""
    last = writes.select(F.col("seq").alias("last_seq"), "value")
    return (entries.join(last, "last_seq")
            .dropDuplicates(["last_seq"]))  # copies of the write lie side by side


def upsert_latest(writes: DataFrame, budgets: DataFrame) -> DataFrame:
    """One entry per (workload, key): last value and size win, first seq kept."""
    return with_values(current_entries(writes, budgets), writes).select(
        "workload", "item_key", "value", "size_bytes", "first_seq", "last_seq", "puts")


def merge_puts(writes: DataFrame, budgets: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries that change by the puts after those in ``entries``, with their new rows.

    Puts are numbered as they are logged, so the later ones have higher numbers.  Only their
    values are read, and of the entries only the keys and counts.
    """
    last = entries.agg(F.max("last_seq")).first()[0]
    later = writes if last is None else writes.where(F.col("seq") > last)
    known = entries.select("workload", "item_key", F.col("first_seq").alias("_first"),
                           F.col("puts").alias("_puts"))
    return (upsert_latest(later, budgets).join(known, ["workload", "item_key"], "left")
            .withColumn("first_seq", F.coalesce("_first", "first_seq"))
            .withColumn("puts", F.col("puts") + F.coalesce("_puts", F.lit(0)))
            .drop("_first", "_puts"))


def retain(entries: DataFrame, frequencies: DataFrame, budgets: DataFrame,
           policy: str | None = None, num_ranges: int | None = None) -> DataFrame:
    """Flag ``retained`` on every entry under its workload's budget and policy.

    FIFO orders newest first (first_seq descending).  LFU orders by access
    count, then last access, both descending, then key; keys never requested
    come last.  An entry is retained while the running byte total up to and
    including it fits the usable budget, so retention stops at the first entry
    that does not fit.  Entries of workloads without a budget are dropped.
    ``policy`` overrides the budgets' policy for every workload.

    Bytes are first added up by ranges of the order: 65,536 positions (FIFO) or one access
    count (LFU).  Ranges before the budget's end are kept whole and those after it dropped
    whole, so only the entries of the range where it ends are put in order.
    """
    e = (entries.join(frequencies.select("workload", "item_key", "freq", "last_access"),
                      ["workload", "item_key"], "left")
         .join(budgets.select("workload", "policy", "max_bytes", "fill_pct"), "workload"))
    if policy is not None:
        e = e.withColumn("policy", F.lit(policy))
    fifo = F.col("policy") == FIFO
    part = F.when(fifo, F.shiftright("first_seq", 16)).otherwise(F.coalesce("freq", F.lit(0)))
    entries = cut_lineage(e.withColumn("_part", part))
    through = (Window.partitionBy("workload").orderBy(F.col("_part").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = (entries.groupBy("workload", "_part").agg(F.sum("size_bytes").alias("_bytes"))
             .withColumn("_through", F.sum("_bytes").over(through))
             .withColumn("_before", F.col("_through") - F.col("_bytes")).drop("_bytes"))
    placed = entries.join(parts, ["workload", "_part"])
    whole = F.coalesce(_fits(F.col("_through")), F.lit(False))
    cut = ~whole & F.coalesce(_fits(F.col("_before")), F.lit(False))
    order = [F.when(fifo, F.col("first_seq")).otherwise(F.col("last_access")).desc_nulls_last(),
             F.col("item_key").asc_nulls_last()]
    ordered = running_total(placed.where(cut), ["workload"], order, F.col("size_bytes"), "_sum", num_ranges)
    ordered = ordered.withColumn("retained", _fits(F.col("_before") + F.col("_sum"))).drop("_sum")
    return (placed.where(~cut).withColumn("retained", whole).unionByName(ordered)
            .drop("_part", "_through", "_before"))


def store_contents(retained: DataFrame, writes: DataFrame) -> DataFrame:
    """The retained entries with their values."""
    return (with_values(retained.where("retained"), writes)
            .select("workload", "policy", "item_key", "value", "size_bytes",
                    "first_seq", "last_seq"))


def store_usage(budgets: DataFrame, retained: DataFrame, oversize: DataFrame) -> DataFrame:
    """Per budget row: items and bytes held, entries dropped, writes oversize."""
    held = (retained.groupBy("workload")
            .agg(F.count_if("retained").alias("items"),
                 F.sum(F.when(F.col("retained"), F.col("size_bytes"))).alias("used_bytes"),
                 F.count_if(~F.col("retained")).alias("dropped")))
    over = oversize.groupBy("workload").agg(F.count(F.lit(1)).alias("oversize"))
    return (budgets.select("workload", "policy", "max_bytes")
            .join(held, "workload", "left").join(over, "workload", "left")
            .select("workload", "policy", "max_bytes",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("items", "used_bytes", "dropped", "oversize")]))


def lookup_keys(reqs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per request: found (a stored non-null value) and the stored value."""
    snap = snapshot.select("workload", "item_key", F.col("value").alias("_value"))
    joined = reqs.join(snap, ["workload", "item_key"], "left")
    found = F.col("_value").isNotNull()
    return joined.select("request_id", "workload", "item_key", found.alias("found"),
                         F.col("_value").alias("value"))


def fill_misses(reqs: DataFrame, snapshot: DataFrame, incidents: DataFrame) -> DataFrame:
    """New entries for requested keys missing from the snapshot.

    The value is the stored event as its service document, made only for the events
    that were missed.  The first request for a missing key gives both first_seq and
    last_seq.
    """
    asked = (reqs.where(F.col("item_key").isNotNull())
             .groupBy("workload", "item_key").agg(F.min("request_id").alias("first_seq")))
    missing = asked.join(snapshot.select("workload", "item_key"), ["workload", "item_key"],
                         "left_anti")
    events = event_doc(incidents.join(missing.select(F.col("item_key").alias("id")).distinct(),
                                      "id", "left_semi"))
    events = events.select(F.col("id").alias("item_key"), F.col("doc").alias("value"))
    return (missing.join(events, "item_key")
            .select("workload", "item_key", "value",
                    (utf8_len(F.col("item_key")) + utf8_len(F.col("value"))).alias("size_bytes"),
                    "first_seq", F.col("first_seq").alias("last_seq")))


def value_drift(writes: DataFrame) -> DataFrame:
    """Keys written with two or more distinct values.

    Values (up to hundreds of KB) are compared through their SHA-256, so the
    distinct count and the last-change test shuffle 32-byte digests.  The two
    newest puts per key come from a rank filter that is trimmed per map task.
    """
    w = distinct_writes(writes.select("workload", "item_key", "seq",
                                      F.sha2(F.col("value"), 256).alias("_h")))
    stats = (w.groupBy("workload", "item_key")
             .agg(F.count(F.lit(1)).alias("puts"),
                  F.count_distinct("_h").alias("distinct_values"),
                  F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
             .where(F.col("distinct_values") >= 2))
    recent = (w.withColumn("_r", F.row_number().over(
        Window.partitionBy("workload", "item_key").orderBy(F.col("seq").desc())))
        .where(F.col("_r") <= 2)
        .groupBy("workload", "item_key")
        .agg(F.max_by("_h", "seq").alias("_last"), F.min_by("_h", "seq").alias("_prev"),
             F.count(F.lit(1)).alias("_k")))
    return (stats.join(recent, ["workload", "item_key"])
            .select("workload", "item_key", "puts", "distinct_values", "first_seq", "last_seq",
                    ((F.col("_k") == 2) & (F.col("_last") != F.col("_prev"))).alias("changed_last")))


def write_churn(writes: DataFrame, reqs: DataFrame) -> DataFrame:
    """Puts, distinct keys, rewrites and bytes per workload and UTC day.

    A write's day is that of the request it followed (request_id = seq).  A
    rewrite is any put that is not its key's first; first puts are found by
    a per-key aggregate, so the hot key adds one row, not one row per put.
    """
    day_of = reqs.select(F.col("request_id").alias("seq"), utc_date(F.col("ts")).alias("day"))
    w = sized_writes(writes).join(day_of, "seq")
    firsts = (distinct_writes(writes.select("seq", "workload", "item_key")).groupBy("workload", "item_key")
              .agg(F.min("seq").alias("seq"))
              .join(day_of, "seq")
              .groupBy("workload", "day").agg(F.count(F.lit(1)).alias("_firsts")))
    per_day = (w.groupBy("workload", "day")
               .agg(F.count(F.lit(1)).alias("puts"),
                    F.count_distinct("item_key").alias("distinct_keys"),
                    F.sum("size").alias("bytes")))
    return (per_day.join(firsts, ["workload", "day"], "left")
            .select("workload", "day", "puts", "distinct_keys",
                    (F.col("puts") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("rewrites"),
                    "bytes"))


def recent_keys(reqs: DataFrame, n: int = 12) -> DataFrame:
    """Distinct keys among each workload's ``n`` newest keyed requests."""
    w = Window.partitionBy("workload").orderBy(F.col("request_id").desc())
    return (reqs.where(F.col("item_key").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .groupBy("workload").agg(F.count_distinct("item_key").alias("recent_keys")))
