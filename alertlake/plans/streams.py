"""Streaming jobs over the tables of one root: each reads its table where it lies, until
it has seen all files, and returns what its sink then holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.session import fresh_path
from alertlake.sources.schemas import INCIDENT_COLUMNS, INCIDENTS
from alertlake.sources.store import EventStore
from alertlake.sources.tables import table_path
from alertlake.streaming import feed, requests
from alertlake.streaming.common import latest_values

DRAIN = {"availableNow": True}


def feed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "ingest-stream")
    store = EventStore(spark, f"{work}/store", base_paths=(table_path(root, "incidents"),))
    feed.ingest_stream(spark, table_path(root, "responses"), store, f"{work}/out",
                       f"{work}/checkpoint", DRAIN, wait=True)
    return (spark.read.schema(INCIDENTS + ", batch_id BIGINT").parquet(store.root)
            .select(*INCIDENT_COLUMNS))


def stream_first_sighting(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "first-sighting-stream")
    feed.first_sighting_stream(spark, table_path(root, "responses"), f"{work}/out",
                               f"{work}/checkpoint", DRAIN, wait=True)
    return spark.read.parquet(f"{work}/out").select(*feed.FIRST_SIGHTING_COLUMNS)


def _changes(spark: SparkSession, root: str, table: str, start, schema: str,
             keys: list[str]) -> DataFrame:
    work = fresh_path(spark, f"{table}-stream")
    start(spark, table_path(root, table), f"{work}/changes", f"{work}/checkpoint", DRAIN, wait=True)
    return latest_values(spark, f"{work}/changes", schema, keys)


def stream_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root, "responses", feed.outcome_counts_stream,
                    "tile_order INT, outcome STRING, responses BIGINT", ["tile_order", "outcome"])


def stream_fetch_totals(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root, "responses", feed.fetch_totals_stream,
                    "fetched_at TIMESTAMP, tile_order INT, fetched BIGINT",
                    ["fetched_at", "tile_order"])


def stream_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root, "requests", requests.hit_rate_stream,
                    "workload STRING, total BIGINT, hits BIGINT, hit_pct DOUBLE", ["workload"])


def stream_key_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root, "requests", requests.key_frequency_stream,
                    "workload STRING, item_key STRING, freq BIGINT, last_access BIGINT",
                    ["workload", "item_key"])


def stream_interval_report(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_path(spark, "interval-stream")
    requests.interval_report_stream(spark, table_path(root, "requests"), f"{work}/out",
                                    f"{work}/checkpoint", trigger=DRAIN, wait=True)
    return (spark.read.schema("workload STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                              "requests BIGINT, mean_interval_s DOUBLE")
            .parquet(f"{work}/out").where(F.col("requests") > 0))
