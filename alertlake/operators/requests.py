"""Request-log metrics: hit rates, pacing, key frequencies and recency.

The log may hold a request twice (identical rows); ``distinct_requests``
drops the copies on ``request_id`` before any metric.  Groups keyed by
workload are few and very large, so every metric over them is an aggregate
with partial (map-side) combining, or a window over pre-aggregated rows whose
number grows with the calendar rather than with the log.  Per-run work is
partitioned by (run_id, workload); a run lasts at most half an hour, which
bounds those groups.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.functions.time import MICROS_PER_SECOND

RUN = ["run_id", "workload"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def keyed(requests: DataFrame) -> DataFrame:
    """Requests that asked for a key (failed requests have none)."""
    return requests.where(F.col("item_key").isNotNull())


def _pct(num: str, den: str):
    return F.try_divide(F.col(num) * 100.0, F.col(den)).cast("double")


def hit_rate(reqs: DataFrame) -> DataFrame:
    """Requests, hits (null counts as no hit) and hit percentage per workload."""
    return (reqs.groupBy("workload")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("hits"))
            .withColumn("hit_pct", _pct("hits", "total")))


def _period(ts_col: str, period: str):
    return F.window(F.col(ts_col), period)


def mean_interval(reqs: DataFrame, period: str = "30 seconds") -> DataFrame:
    """Requests and mean pause (s) per workload and tumbling period."""
    return (reqs.groupBy("workload", _period("ts", period).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.avg("interval_ms") / 1000.0, F.lit(0.0)).alias("mean_interval_s"))
            .select("workload", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests", "mean_interval_s"))


def running_hit_rate(reqs: DataFrame, period: str = "30 seconds") -> DataFrame:
    """Cumulative totals and hit rate at each period; the mean pause is per period."""
    per = (reqs.groupBy("workload", _period("ts", period).alias("w"))
           .agg(F.count(F.lit(1)).alias("_n"),
                F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("_h"),
                F.coalesce(F.avg("interval_ms") / 1000.0, F.lit(0.0)).alias("mean_interval_s")))
    w = (Window.partitionBy("workload").orderBy("w.start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per.withColumn("total", F.sum("_n").over(w))
            .withColumn("hits", F.sum("_h").over(w))
            .select("workload", F.col("w.start").alias("window_start"), "total", "hits",
                    _pct("hits", "total").alias("hit_pct"), "mean_interval_s"))


def key_frequency(reqs: DataFrame) -> DataFrame:
    """Access count and last access (highest request_id) per workload and key."""
    return (keyed(reqs).groupBy("workload", "item_key")
            .agg(F.count(F.lit(1)).alias("freq"), F.max("request_id").alias("last_access")))


def key_hits(reqs: DataFrame) -> DataFrame:
    """Requests and hits per workload and key (one partial aggregate; a hot key
    is combined inside each map task before the shuffle)."""
    return (keyed(reqs).groupBy("workload", "item_key")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("hits")))


def latest_n(reqs: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` newest keyed requests per run and workload, rank 1 newest."""
    w = Window.partitionBy(*RUN).orderBy(F.col("request_id").desc())
    return (keyed(reqs).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("run_id", "workload", "rank", "request_id", "item_key"))


def top_requested_keys(reqs: DataFrame, n: int = 10) -> DataFrame:
    per_key = key_hits(reqs)
    w = Window.partitionBy("workload").orderBy(F.col("requests").desc(), F.col("item_key").asc())
    return (per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("workload", "rank", "item_key", "requests", "hits",
                    _pct("hits", "requests").alias("hit_pct")))


def interval_percentiles(reqs: DataFrame, quantiles=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per workload.

    Values are first counted per (workload, value); the cumulative window then
    runs over distinct values only.  Percentile q is the smallest v with
    count(values <= v) >= q/100 * n, compared in integers.
    """
    vals = reqs.where(F.col("interval_ms").isNotNull())
    hist = vals.groupBy("workload", "interval_ms").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy("workload").orderBy("interval_ms")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wn = Window.partitionBy("workload")
    cum = (hist.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("n", F.sum("_c").over(wn)))
    aggs = [F.first("n").alias("n"), F.min("interval_ms").alias("min_ms"),
            F.max("interval_ms").alias("max_ms")]
    for q in quantiles:
        reached = F.col("_cum") * 100 >= F.col("n") * q
        aggs.append(F.min(F.when(reached, F.col("interval_ms"))).alias(f"p{q}"))
    return (cum.groupBy("workload").agg(*aggs)
            .select("workload", F.col("n").cast("bigint").alias("n"), "min_ms",
                    *[f"p{q}" for q in quantiles], "max_ms"))


def approx_interval_quantiles(reqs: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketch per workload (rank error ~ 1/accuracy)."""
    vals = reqs.where(F.col("interval_ms").isNotNull())
    q = F.percentile_approx("interval_ms", list(quantiles), accuracy)
    out = vals.groupBy("workload").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("workload", "n", *[F.col("_q")[i].cast("bigint").alias(nm)
                                          for i, nm in enumerate(names)])


def approx_distinct_keys(reqs: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct keys per workload.

    DataSketches HLL with 2**lg_k buckets (relative standard error about
    0.4% at lg_k 16, exact while the distinct count is small).  Its partial
    aggregate is a compact binary sketch, and sketches of separate logs merge.
    """
    sketch = F.hll_sketch_agg("item_key", lg_k)
    return (keyed(reqs).groupBy("workload")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_keys")))


def heavy_keys(reqs: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys that take at least ``share`` of their workload's keyed requests, with counts.

    A frequent-items sketch follows a fixed number of keys per workload, so memory is
    bounded at any log size.  Its counts are never too low, and too high by about a
    hundredth of ``share`` at most: no heavy key is missed.
    """
    top = F.expr(f"approx_top_k(item_key, {ceil(1.1 / share)}, {ceil(200 / share)})")
    sketched = (reqs.where("item_key IS NOT NULL").groupBy("workload")
                .agg(F.count(F.lit(1)).alias("_n"), top.alias("_top")))
    return (sketched.select("workload", "_n", F.inline("_top").alias("item_key", "est_requests"))
            .where(F.col("est_requests") * 1_000_000 >= F.col("_n") * round(share * 1_000_000))
            .drop("_n"))


POPULARITY_BUCKETS = [(1, 1, "1"), (2, 3, "2-3"), (4, 10, "4-10"), (11, 100, "11-100")]


def hit_rate_by_popularity(reqs: DataFrame) -> DataFrame:
    """Hit rate per request-count bucket of keys: 1, 2-3, 4-10, 11-100, >100."""
    per_key = key_hits(reqs)
    bucket = None
    for lo, hi, label in POPULARITY_BUCKETS:
        cond = F.col("requests").between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit(">100"))
    return (per_key.withColumn("bucket", bucket)
            .groupBy("workload", "bucket")
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("requests").alias("requests"),
                 F.sum("hits").alias("hits"))
            .withColumn("hit_pct", _pct("hits", "requests")))


def hit_rate_by_event_type(reqs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Hit rate per workload and the requested event's type (null when unknown).

    Requests are reduced to one row per (workload, key) before the join, so
    the hottest key joins once instead of once per request.
    """
    per_key = key_hits(reqs)
    types = incidents.where(F.col("id").isNotNull()).select(
        F.col("id").alias("item_key"), "event_type")
    return (per_key.join(types, "item_key", "left")
            .groupBy("workload", "event_type")
            .agg(F.sum("requests").alias("requests"), F.sum("hits").alias("hits"))
            .withColumn("hit_pct", _pct("hits", "requests")))


def run_summary(reqs: DataFrame) -> DataFrame:
    return (reqs.groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("item_key").isNull()).alias("failed"),
                 F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("hits"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.coalesce(F.avg("interval_ms") / 1000.0, F.lit(0.0)).alias("mean_interval_s"))
            .select(*RUN, "requests", "failed", "hits", _pct("hits", "requests").alias("hit_pct"),
                    "first_ts", "last_ts", "mean_interval_s"))


def recent_buffer_reuse(reqs: DataFrame, depth: int = 12) -> DataFrame:
    """Share of keyed requests whose key was among the ``depth`` previous ones.

    A request repeats when the previous request for the same key lies at most
    ``depth`` positions earlier in its (run, workload) sequence.
    """
    k = keyed(reqs)
    pos = k.withColumn("_pos", F.row_number().over(Window.partitionBy(*RUN).orderBy("request_id")))
    prev = pos.withColumn("_prev", F.lag("_pos").over(
        Window.partitionBy(*RUN, "item_key").orderBy("request_id")))
    repeat = F.coalesce(F.col("_pos") - F.col("_prev") <= depth, F.lit(False))
    return (prev.groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(repeat).alias("repeats"))
            .withColumn("repeat_pct", _pct("repeats", "requests")))


def request_sessions(reqs: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Activity sessions per workload, split where the idle gap exceeds the limit.

    Requests are first folded into buckets as wide as the gap: no gap inside a
    bucket can exceed the limit, so sessions only break between consecutive
    non-empty buckets.  The ordered window then runs over buckets, whose
    number grows with the time span, not with the log.
    """
    gap_us = gap_seconds * MICROS_PER_SECOND
    b = F.floor(F.unix_micros("ts") / gap_us)
    buckets = (reqs.groupBy("workload", b.alias("_b"))
               .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("workload").orderBy("_b")
    starts = F.coalesce(
        F.unix_micros("_first") - F.lag(F.unix_micros("_last")).over(w) > gap_us, F.lit(True))
    sess = (buckets.withColumn("_start", starts.cast("int"))
            .withColumn("_sid", F.sum("_start").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (reqs.select("workload", b.alias("_b"), "run_id").distinct()
            .join(sess.select("workload", "_b", "_sid"), ["workload", "_b"])
            .groupBy("workload", "_sid").agg(F.count_distinct("run_id").alias("runs")))
    return (sess.groupBy("workload", "_sid")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("requests"))
            .join(runs, ["workload", "_sid"])
            .select("workload", "session_start", "session_end", "requests", "runs"))


REUSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("workload", T.StringType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("prev_request_id", T.LongType()),
    T.StructField("reuse_distance", T.LongType()),
])


def _stack_distances(pdf):
    """Reuse distance of each request of one (run, workload) sequence.

    A Fenwick tree marks the latest position of every key; the distinct keys
    seen strictly between a key's previous and current request are the marks
    inside that span.  O(n log n) for a sequence of n requests.
    """
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("request_id", kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    tree = np.zeros(n + 1, dtype=np.int64)

    def add(i, delta):
        i += 1
        while i <= n:
            tree[i] += delta
            i += i & -i

    def prefix(i):  # sum of marks at positions < i
        s = 0
        while i > 0:
            s += tree[i]
            i -= i & -i
        return s

    last: dict[str, int] = {}
    prev_id = np.full(n, -1, dtype=np.int64)
    dist = np.full(n, -1, dtype=np.int64)
    keys = pdf["item_key"].tolist()
    rids = pdf["request_id"].to_numpy()
    for i, key in enumerate(keys):
        p = last.get(key)
        if p is not None:
            prev_id[i] = rids[p]
            dist[i] = prefix(i) - prefix(p + 1)
            add(p, -1)
        add(i, 1)
        last[key] = i
    out = pdf[["request_id", "run_id", "workload", "item_key"]].copy()
    out["prev_request_id"] = pd.array(np.where(prev_id >= 0, prev_id, 0), dtype="Int64")
    out["reuse_distance"] = pd.array(np.where(dist >= 0, dist, 0), dtype="Int64")
    out.loc[prev_id < 0, ["prev_request_id", "reuse_distance"]] = pd.NA
    return out


def reuse_distance(reqs: DataFrame) -> DataFrame:
    """Per keyed request: the previous request for the same key in its run and
    workload, and the number of distinct other keys asked in between.

    Counting distinct keys over a sliding span has no built-in form that
    avoids emitting pairs; each (run, workload) sequence, bounded by the run's
    half-hour length, is processed by one Arrow-batched pandas call.
    """
    k = keyed(reqs).select("request_id", "run_id", "workload", "item_key")
    return k.groupBy(*RUN).applyInPandas(_stack_distances, REUSE_SCHEMA)
