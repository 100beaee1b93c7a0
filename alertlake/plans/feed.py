"""Feed ingestion jobs: landed responses -> outcomes, quarantine, event store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import feed
from alertlake.session import fresh_path
from alertlake.sources.schemas import INCIDENT_COLUMNS
from alertlake.sources.store import EventStore
from alertlake.sources.tables import Tables

SIGHTINGS_SCHEMA = (
    "fetched_at TIMESTAMP, tile_order INT, pos INT, id STRING, event_type STRING, "
    "subtype STRING, street STRING, city STRING, lon DOUBLE, lat DOUBLE, "
    "timestamp TIMESTAMP, raw_data STRING, reason STRING")


@dataclass
class IngestResult:
    outcomes: DataFrame
    quarantine: DataFrame
    appended: DataFrame
    cycle_totals: DataFrame
    insert_outcomes: DataFrame


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def staged_alerts(responses: DataFrame) -> DataFrame:
    """The parsed alerts and outcomes of responses as a written table, for jobs that read
    them more than once."""
    return _write(feed.landed_alerts(responses), fresh_path(responses.sparkSession, "landed-alerts"))


def staging_path(out_root: str, batch_id: int) -> str:
    return f"{out_root.rstrip('/')}/sightings/batch_id={int(batch_id)}"


def ingest_landing(responses: DataFrame, store: EventStore, out_root: str,
                   batch_id: int) -> IngestResult:
    """Ingest one landing of responses as batch ``batch_id`` of ``store``.

    Writes, each under ``<out_root>/<table>/batch_id=N`` with overwrite:
    ``outcomes`` (one row per response), ``sightings`` (parsed alerts, the
    staging table every later step reads, so bodies are parsed once),
    ``quarantine`` (refused sightings with their reason), ``cycle_totals``
    and ``insert_outcomes``; new events go to the store's batch N.  Running
    the same batch again rewrites the same rows, and a later batch over the
    same landing appends nothing.
    """
    landed = _write(feed.landed_alerts(responses), staging_path(out_root, batch_id))
    first = feed.first_sighting(feed.valid_sightings(feed.sightings(landed)))
    new = feed.new_events(first, store.read(before_batch=batch_id).select("id"))
    return record_landing(landed, new, store, out_root, batch_id)


def record_landing(landed: DataFrame, new: DataFrame, store: EventStore, out_root: str,
                   batch_id: int) -> IngestResult:
    """Append the ``new`` sightings among the ``landed`` alerts and write the reports."""
    out = out_root.rstrip("/")
    part = f"batch_id={int(batch_id)}"
    outcomes = _write(feed.response_outcomes(landed), f"{out}/outcomes/{part}")
    sights = feed.sightings(landed)
    quarantine = _write(feed.rejected_alerts(sights), f"{out}/quarantine/{part}")
    appended = store.append(feed.to_incident(new), batch_id)
    totals = _write(feed.cycle_totals(outcomes), f"{out}/cycle_totals/{part}")
    inserts = _write(feed.insert_outcomes(outcomes, sights, appended),
                     f"{out}/insert_outcomes/{part}")
    return IngestResult(outcomes, quarantine, appended, totals, inserts)


def appended_events(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """The events an ingestion of ``responses`` would append, without writing."""
    first = feed.first_sighting(feed.valid_sightings(feed.sightings(responses)))
    return feed.to_incident(feed.new_events(first, stored.select("id")))


# ---- jobs over a table root -------------------------------------------------

def feed_ingest_batch(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Ingest the landed responses into the store at ``store_root`` (a new one if none is
    given), whose base is the stored incidents; returns the appended events.  The same
    landing appends nothing the second time."""
    t = Tables(spark, root)
    work = store_root or fresh_path(spark, "ingest")
    store = EventStore(spark, f"{work}/store", base_paths=(t.path("incidents"),))
    result = ingest_landing(t.responses, store, f"{work}/out", store.next_batch())
    return result.appended.select(*INCIDENT_COLUMNS)


def response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return feed.response_outcomes(Tables(spark, root).responses)


def alert_sightings(spark: SparkSession, root: str) -> DataFrame:
    return feed.alert_sightings(Tables(spark, root).responses)


def rejected_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table and returns it as read back."""
    sights = feed.sightings(Tables(spark, root).responses)
    return _write(feed.rejected_alerts(sights), fresh_path(spark, "quarantine"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return feed.valid_sightings(feed.sightings(Tables(spark, root).responses))


def first_sighting(spark: SparkSession, root: str) -> DataFrame:
    return feed.first_sighting(_valid(spark, root)).select(*feed.SIGHTING_COLUMNS)


def cycle_totals(spark: SparkSession, root: str) -> DataFrame:
    return feed.cycle_totals(feed.response_outcomes(Tables(spark, root).responses))


def insert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    landed = staged_alerts(t.responses)
    sights = feed.sightings(landed)
    first = feed.first_sighting(feed.valid_sightings(sights))
    appended = feed.new_events(first, t.incidents.select("id"))
    return feed.insert_outcomes(feed.response_outcomes(landed), sights, appended)


def alert_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return feed.alert_lifetimes(_valid(spark, root))


def alert_revisions(spark: SparkSession, root: str) -> DataFrame:
    return feed.alert_revisions(_valid(spark, root))


def edge_double_reports(spark: SparkSession, root: str) -> DataFrame:
    return feed.edge_double_reports(_valid(spark, root))


def feed_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_health_hourly(feed.response_outcomes(Tables(spark, root).responses))


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    return feed.landing_delay(Tables(spark, root).responses)


def approx_distinct_alerts_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_distinct_alerts_daily(_valid(spark, root))


def accidents_from_feed(spark: SparkSession, root: str, event_type: str = "ACCIDENT",
                        limit: int = 10) -> DataFrame:
    """Ten events of one type straight from raw feed responses: parse, validate,
    keep first sightings, then answer the by-type query."""
    from alertlake.operators.events import by_type
    first = feed.to_incident(feed.first_sighting(_valid(spark, root)))
    return by_type(first, event_type, limit)

