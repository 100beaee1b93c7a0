"""Jobs over the event store: service answers, samples, checks and rewrites."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import events
from alertlake.plans.feed import appended_events
from alertlake.session import fresh_path
from alertlake.sources.schemas import INCIDENT_COLUMNS, INCIDENTS
from alertlake.sources.store import VersionedTable
from alertlake.sources.tables import Tables, stored_size

# Target size of the files when a job rewrites the store.
BYTES_PER_FILE = 256 << 20


def event_api_by_type(spark: SparkSession, root: str, event_type: str = "ACCIDENT",
                      limit: int = 10) -> DataFrame:
    return events.by_type(Tables(spark, root).incidents, event_type, limit)


def event_api_count(spark: SparkSession, root: str) -> DataFrame:
    return events.count_events(Tables(spark, root).incidents)


def event_api_random(spark: SparkSession, root: str, seed: int = 42, n: int = 1) -> DataFrame:
    return events.random_events(Tables(spark, root).incidents, seed, n)


def bernoulli_sample_events(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return (events.bernoulli_sample(Tables(spark, root).incidents, fraction, seed)
            .select("id", "event_type", "lon", "lat"))


def stratified_sample_by_type(spark: SparkSession, root: str, per_type: int = 5,
                              seed: int = 42) -> DataFrame:
    return (events.stratified_sample(Tables(spark, root).incidents, per_type, seed)
            .select("event_type", "rank", "id", "lon", "lat"))


def sample_with_replacement(spark: SparkSession, root: str, n: int = 1000,
                            seed: int = 42) -> DataFrame:
    return (events.sample_with_replacement(Tables(spark, root).incidents, n, seed)
            .select("draw", "id", "event_type"))


def export_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every event as a JSON document (one per line) and read them back."""
    path = fresh_path(spark, "export-json")
    events.event_doc(Tables(spark, root).incidents).select("doc").write.text(path)
    docs = spark.read.text(path)
    return docs.select(F.variant_get(F.parse_json("value"), "$.id", "string").alias("id"),
                       F.col("value").alias("doc"))


def missing_field_report(spark: SparkSession, root: str) -> DataFrame:
    return events.missing_field_report(Tables(spark, root).incidents)


def type_subtype_matrix(spark: SparkSession, root: str) -> DataFrame:
    return events.type_subtype_matrix(Tables(spark, root).incidents)


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return events.raw_field_inventory(Tables(spark, root).incidents)


def street_hotspots(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return events.street_hotspots(Tables(spark, root).incidents, top)


def store_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """The violation report (empty for a sound store).

    ``events.assert_integrity`` is the failing form used before a rewrite is
    published.
    """
    return events.integrity_violations(Tables(spark, root).incidents)


def daily_type_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stored = t.incidents
    all_events = stored.select(*INCIDENT_COLUMNS).unionByName(appended_events(t.responses, stored))
    return events.daily_type_trend(all_events).select("day", "event_type", "events",
                                                      "running_events")


def compact(incidents: DataFrame, target_root: str, bytes_per_file: int = BYTES_PER_FILE) -> DataFrame:
    """Rewrite the store into fewer, larger files in arrival order and publish it.

    The new version is written to a fresh folder, checked against the source
    row count, and only then made current.
    """
    spark = incidents.sparkSession
    rows, files, size = stored_size(incidents)
    files = max(1, min(files, ceil(size / bytes_per_file)))
    laid_out = (incidents.repartitionByRange(files, "fetched_at", "tile_order", "pos")
                .sortWithinPartitions("fetched_at", "tile_order", "pos"))
    return VersionedTable(spark, target_root).publish(laid_out, expected_rows=rows,
                                                      schema=INCIDENTS)


def publish_store(version: DataFrame, store: VersionedTable) -> DataFrame:
    """Make ``version`` the event store, or fail and leave readers where they are if it
    breaks a rule of the store."""
    return store.publish(version, schema=INCIDENTS, check=events.assert_integrity)


def backfill_raw_fields(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the event store with typed columns for details of the raw payload."""
    stored = Tables(spark, root).incidents
    stored.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    target = VersionedTable(spark, store_root or fresh_path(spark, "widened-store"))
    return target.publish(events.with_raw_fields(stored))


def compact_event_store(spark: SparkSession, root: str) -> DataFrame:
    return compact(Tables(spark, root).incidents, fresh_path(spark, "compacted-store"))


def hourly_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return events.hourly_type_profile(Tables(spark, root).incidents)
