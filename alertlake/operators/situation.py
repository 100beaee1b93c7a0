"""The traffic situation over time: outages of the feed, active alerts, their history,
lasting hazards and accidents that hold up traffic."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.geo import chord_for_km, haversine_km, unit_vector
from alertlake.functions.time import utc_date
from alertlake.operators import feed
from alertlake.operators.events import with_raw_fields

STATE = ["event_type", "subtype", "street", "city", "lon", "lat", "reliability", "confidence"]


def _runs(rows: DataFrame, *group: str) -> DataFrame:
    """Successive rows of a sector that are alike in ``failed``, as one row each."""
    in_order = Window.partitionBy(*group).orderBy("first_at")
    changed = (F.col("failed") != F.lag("failed").over(in_order)).cast("int")
    numbered = rows.withColumn("_changed", F.coalesce(changed, F.lit(0))).withColumn(
        "_run", F.sum("_changed").over(in_order))
    return numbered.groupBy(*group, "_run", "failed").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("polls").alias("polls")).drop("_run")


def outage_spans(outcomes: DataFrame) -> DataFrame:
    """Spans of failed polls in a row per sector, with the good poll that ended each.

    Polls are first reduced to runs within each day, and only those are put together per
    sector, so no task orders all polls of a sector.
    """
    polls = outcomes.select(
        "tile_order", utc_date(F.col("fetched_at")).alias("_day"),
        F.col("outcome").isin(feed.HTTP_ERROR, feed.MALFORMED).alias("failed"),
        F.col("fetched_at").alias("first_at"), F.col("fetched_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("polls"))
    spans = _runs(_runs(polls, "tile_order", "_day"), "tile_order")
    following = F.lead("first_at").over(Window.partitionBy("tile_order").orderBy("first_at"))
    return (spans.withColumn("recovered_at", following).where("failed")
            .select("tile_order", F.col("first_at").alias("started_at"),
                    F.col("last_at").alias("last_failed_at"), "recovered_at",
                    F.col("polls").alias("failed_polls")))


def repeated_locations(events: DataFrame, cells_per_degree: int = 1000, min_days: int = 2) -> DataFrame:
    """Grid cells where events of one type fall on several UTC days."""
    cell = {f"cell_{axis}": F.floor(F.col(c) * float(cells_per_degree)).cast("bigint")
            for axis, c in (("x", "lon"), ("y", "lat"))}
    daily = (events.where(F.col("event_type").isNotNull())
             .select(*(c.alias(n) for n, c in cell.items()), "event_type",
                     utc_date(F.col("fetched_at")).alias("day"))
             .groupBy("cell_x", "cell_y", "event_type", "day").agg(F.count(F.lit(1)).alias("n")))
    return (daily.groupBy("cell_x", "cell_y", "event_type")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("alerts"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .where(F.col("days") >= min_days))


def active_alerts(landed: DataFrame, incidents: DataFrame) -> DataFrame:
    """Alerts in the latest ok response of each sector, with their newest details and the
    first time each was seen, in the feed or in the store."""
    polls = (feed.response_outcomes(landed).where(F.col("outcome") == feed.OK)
             .groupBy("tile_order").agg(F.max("fetched_at").alias("fetched_at")))
    seen = feed.valid_sightings(feed.sightings(landed)).where(F.col("id").isNotNull())
    details = ["fetched_at", "tile_order", "event_type", "subtype", "street", "city", "lon", "lat"]
    newest = F.struct("fetched_at", -F.col("tile_order"), -F.col("pos"))
    active = (seen.join(polls, feed.RESPONSE_KEY, "left_semi").groupBy("id")
              .agg(F.max_by(F.struct(*details), newest).alias("now")))
    times = seen.select("id", "fetched_at").unionByName(incidents.select("id", "fetched_at"))
    since = (times.join(active.select("id"), "id", "left_semi").groupBy("id")
             .agg(F.min("fetched_at").alias("active_since")))
    return active.join(since, "id").select(
        "id", F.col("now.fetched_at").alias("seen_at"), "active_since",
        *(f"now.{c}" for c in details[1:]))


def alert_history(valid: DataFrame) -> DataFrame:
    """Every state that the feed reported for an alert, as numbered versions with the time
    each held.  A state that returns later is a new version.

    An alert's sightings lie in one group; they end when the alert does.
    """
    first = F.min_by(F.struct("event_type", "subtype", "street", "city", "lon", "lat", "raw_data"),
                     F.struct("tile_order", "pos"))
    seen = (valid.where(F.col("id").isNotNull()).groupBy("id", "fetched_at").agg(first.alias("_first"))
            .select("id", "fetched_at", "_first.*"))
    seen = with_raw_fields(seen).select("id", "fetched_at", F.struct(*STATE).alias("state"))
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    before = F.lag("state").over(in_order)
    starts = seen.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("_new")
    return starts.select(
        "id", F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"),
        "state.*")


def _cells(side: float, span: int) -> list[Column]:
    """Cubes on the unit sphere and stretches of time, so that neighbours are near in both."""
    return [F.floor(c / side).alias(f"c{i}") for i, c in enumerate(unit_vector(F.col("lon"), F.col("lat")))] + [
        F.floor(F.col("t") / span).alias("c3")]


def accident_jam_impact(incidents: DataFrame, max_km: float = 1.0, max_minutes: int = 30) -> DataFrame:
    """Jams near each accident that were reported shortly before it, and at its time or
    shortly after.

    Both sides meet in cells as large as the limits, so a row is compared only with those in
    the cells around it.  Jams at one point and time travel as one row.
    """
    side, span = chord_for_km(max_km) * (1 + 1e-9), max_minutes * 60 * 1_000_000
    at = F.coalesce("published_at", "fetched_at")
    events = (with_raw_fields(incidents.where(F.col("event_type").isin("ACCIDENT", "JAM")))
              .select("id", "event_type", "lon", "lat", at.alias("reported_at"), F.unix_micros(at).alias("t")))
    jams = (events.where("event_type = 'JAM'").groupBy("lon", "lat", "t").agg(F.count(F.lit(1)).alias("n")))
    jams = jams.select(*_cells(side, span), F.col("lon").alias("jam_lon"), F.col("lat").alias("jam_lat"),
                       F.col("t").alias("jam_t"), "n")
    accidents = events.where("event_type = 'ACCIDENT'")
    around = F.explode(F.array(*(F.array(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=4))))
    accidents = (accidents.select("id", "reported_at", "t", "lon", "lat", *_cells(side, span),
                                  around.alias("_o"))
                 .withColumns({f"c{i}": F.col(f"c{i}") + F.col("_o")[i] for i in range(4)}))
    near = haversine_km(F.col("lon"), F.col("lat"), F.col("jam_lon"), F.col("jam_lat")) <= max_km
    later = F.col("jam_t") - F.col("t")

    def jams_in(low: int, high: int) -> Column:
        return F.coalesce(F.sum(F.when(near & later.between(low, high), F.col("n"))), F.lit(0))

    return (accidents.join(jams, [f"c{i}" for i in range(4)], "left")
            .groupBy("id", "reported_at")
            .agg(jams_in(-span, -1).alias("jams_before"), jams_in(0, span).alias("jams_after")))
