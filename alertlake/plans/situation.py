"""Jobs that describe the traffic situation and the state of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.operators import feed, situation
from alertlake.plans.feed import appended_events, staged_alerts
from alertlake.session import fresh_path
from alertlake.sources.tables import Tables


def sector_outage_spans(spark: SparkSession, root: str) -> DataFrame:
    return situation.outage_spans(feed.response_outcomes(Tables(spark, root).polls))


def repeated_location_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stored events count together with those that the landed responses would add."""
    t = Tables(spark, root)
    columns = ["event_type", "lon", "lat", "fetched_at"]
    new = appended_events(t.responses, t.incidents).select(*columns)
    return situation.repeated_locations(t.incidents.select(*columns).unionByName(new))


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return situation.active_alerts(staged_alerts(t.responses), t.incidents)


def alert_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the history to ``path`` (a new one if none is given) and read it."""
    path = path or fresh_path(spark, "alert-history")
    valid = feed.valid_sightings(feed.sightings(Tables(spark, root).responses))
    situation.alert_history(valid).write.parquet(path)
    return spark.read.parquet(path)


def accident_jam_impact(spark: SparkSession, root: str) -> DataFrame:
    return situation.accident_jam_impact(Tables(spark, root).incidents)
