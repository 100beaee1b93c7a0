"""Jobs that rebuild and report the cache from its put and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import cache
from alertlake.operators import requests as rq
from alertlake.operators.replay import replay_policies
from alertlake.session import fresh_path
from alertlake.sources.schemas import ENTRIES
from alertlake.sources.store import ChangeTable, VersionedTable
from alertlake.sources.tables import Tables


def _retained(t: Tables, policy: str | None = None, workload: str | None = None):
    entries = cache.current_entries(t.writes, t.budgets)
    if workload is not None:
        entries = entries.where(F.col("workload") == workload)
    freq = rq.key_frequency(rq.distinct_requests(t.requests))
    return cache.retain(entries, freq, t.budgets, policy=policy)


def reject_oversize(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cache.reject_oversize(t.writes, t.budgets)


def upsert_latest(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Bring the table of current entries at ``snapshot_root`` (a new one if none is given)
    up to date with the put log: only puts logged since the last run are compacted."""
    t = Tables(spark, root)
    table = ChangeTable(spark, snapshot_root or fresh_path(spark, "entries"),
                        ENTRIES + ", puts BIGINT", ["workload", "item_key"])
    table.write(cache.merge_puts(t.writes, t.budgets, table.read()), table.next_batch())
    return table.read()


def retain_newest(spark: SparkSession, root: str, workload: str = "uniform") -> DataFrame:
    retained = _retained(Tables(spark, root), cache.FIFO, workload)
    return retained.select("workload", "item_key", "first_seq", "size_bytes", "retained")


def retain_hottest(spark: SparkSession, root: str, workload: str = "normal") -> DataFrame:
    retained = _retained(Tables(spark, root), cache.LFU, workload)
    return retained.select("workload", "item_key", "freq", "last_access", "size_bytes",
                           "retained")


def store_contents(t: Tables) -> DataFrame:
    retained = _retained(t)
    return cache.store_contents(retained, t.writes)


def cache_store_contents(spark: SparkSession, root: str,
                         snapshot_root: str | None = None) -> DataFrame:
    """Rebuild every workload's contents under its policy and publish them."""
    contents = store_contents(Tables(spark, root))
    target = VersionedTable(spark, snapshot_root or fresh_path(spark, "cache-contents"))
    return target.publish(contents, schema=(
        "workload STRING, policy STRING, item_key STRING, value STRING, size_bytes BIGINT, "
        "first_seq BIGINT, last_seq BIGINT"))


def store_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    retained = _retained(t)
    return cache.store_usage(t.budgets, retained, cache.reject_oversize(t.writes, t.budgets))


def workload_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per budgeted workload: traffic, latest pacing and cache use."""
    t = Tables(spark, root)
    reqs = rq.distinct_requests(t.requests)
    rates = rq.hit_rate(reqs)
    last_mean = (rq.mean_interval(reqs).groupBy("workload")
                 .agg(F.max_by("mean_interval_s", "window_start").alias("last_mean_interval_s")))
    retained = _retained(t)
    usage = cache.store_usage(t.budgets, retained, cache.reject_oversize(t.writes, t.budgets))
    recent = cache.recent_keys(reqs)
    return (usage.join(rates, "workload", "left").join(last_mean, "workload", "left")
            .join(recent, "workload", "left")
            .select("workload",
                    F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
                    "hit_pct", "last_mean_interval_s",
                    (F.col("used_bytes") / 1024.0).alias("used_kb"),
                    (F.col("max_bytes") / 1024.0).alias("max_kb"),
                    "policy", "items",
                    F.coalesce(F.col("recent_keys"), F.lit(0)).cast("bigint").alias("recent_keys")))


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    snapshot = store_contents(t)
    return cache.lookup_keys(rq.distinct_requests(t.requests), snapshot)


def fill_misses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cache.fill_misses(rq.distinct_requests(t.requests), store_contents(t), t.incidents)


def value_drift(spark: SparkSession, root: str) -> DataFrame:
    return cache.value_drift(Tables(spark, root).writes)


def cache_policy_replay(spark: SparkSession, root: str) -> DataFrame:
    """Requests and hits of FIFO and LFU caches of each budgeted size."""
    t = Tables(spark, root)
    return replay_policies(rq.distinct_requests(t.requests),
                           cache.current_entries(t.writes, t.budgets), t.budgets)


def write_churn(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cache.write_churn(t.writes, rq.distinct_requests(t.requests))


