"""Jobs over the request log (one row per request, copies dropped first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import requests as rq
from alertlake.operators.model import train_hit_model
from alertlake.operators.synthetic import request_log
from alertlake.sources.tables import Tables


def _reqs(spark: SparkSession, root: str) -> DataFrame:
    return rq.distinct_requests(Tables(spark, root).requests)


def hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return rq.hit_rate(_reqs(spark, root))


def mean_interval(spark: SparkSession, root: str, period: str = "30 seconds") -> DataFrame:
    return rq.mean_interval(_reqs(spark, root), period)


def running_hit_rate(spark: SparkSession, root: str, period: str = "30 seconds") -> DataFrame:
    return rq.running_hit_rate(_reqs(spark, root), period)


def key_frequency(spark: SparkSession, root: str) -> DataFrame:
    return rq.key_frequency(_reqs(spark, root))


def latest_n(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    return rq.latest_n(_reqs(spark, root), n)


def top_requested_keys(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rq.top_requested_keys(_reqs(spark, root), n)


def interval_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return rq.interval_percentiles(_reqs(spark, root))


def approx_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rq.approx_interval_quantiles(_reqs(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return rq.approx_distinct_keys(_reqs(spark, root))


def approx_heavy_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return rq.heavy_keys(_reqs(spark, root), share)


def hit_rate_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    return rq.hit_rate_by_popularity(_reqs(spark, root)).select(
        "workload", "bucket", "keys", "requests", "hits", "hit_pct")


def hit_rate_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    return rq.hit_rate_by_event_type(_reqs(spark, root), Tables(spark, root).incidents).select(
        "workload", "event_type", "requests", "hits", "hit_pct")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return rq.run_summary(_reqs(spark, root))


def reuse_distance(spark: SparkSession, root: str) -> DataFrame:
    return rq.reuse_distance(_reqs(spark, root))


def recent_buffer_reuse(spark: SparkSession, root: str, depth: int = 12) -> DataFrame:
    return rq.recent_buffer_reuse(_reqs(spark, root), depth).select(
        "run_id", "workload", "requests", "repeats", "repeat_pct")


def request_sessions(spark: SparkSession, root: str, gap_seconds: int = 300) -> DataFrame:
    return rq.request_sessions(_reqs(spark, root), gap_seconds)


def hit_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out metrics and coefficients of the hit classifier."""
    _, metrics = train_hit_model(_reqs(spark, root))
    return metrics


def synthetic_request_log(spark: SparkSession, root: str, n: int = 100_000,
                          seed: int = 42) -> DataFrame:
    """``n`` made-up requests for each workload that ask for stored events."""
    return request_log(Tables(spark, root).incidents, n, seed)
