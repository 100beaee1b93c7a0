"""Queries over the event store: the event service's answers and store checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions import json as J
from alertlake.functions.hashing import (digest_prefix_int, fraction_threshold,
                                         seeded_digest)
from alertlake.functions.text import fold_spacing_case, is_blank
from alertlake.functions.time import utc_date, utc_http_date
from alertlake.sources.schemas import INCIDENT_COLUMNS

ARRIVAL = ["fetched_at", "tile_order", "pos"]
# Milliseconds since 1970 of the first and last moment that a timestamp can show.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def by_type(incidents: DataFrame, event_type: str, limit: int = 10) -> DataFrame:
    """First ``limit`` events of one exact type in arrival order, ranked from 1.

    Planned as a pushed-down equality filter and a top-k (no full sort).
    """
    top = (incidents.where(F.col("event_type") == F.lit(event_type))
           .orderBy(*ARRIVAL).limit(limit))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ARRIVAL)))
    return ranked.select("rank", *INCIDENT_COLUMNS)


def count_events(incidents: DataFrame) -> DataFrame:
    """One row with the number of stored events; 0 for an empty store."""
    return incidents.agg(F.count(F.lit(1)).alias("events"))


def random_events(incidents: DataFrame, seed: int = 42, n: int = 1) -> DataFrame:
    """``n`` events with the smallest seeded MD5 of their id (top-k, no sort)."""
    return (incidents.withColumn("_h", seeded_digest(seed, F.col("id")))
            .orderBy("_h").limit(n).select(*INCIDENT_COLUMNS))


def bernoulli_sample(incidents: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently when its seeded hash falls below ``fraction``."""
    h = digest_prefix_int(seeded_digest(seed, F.col("id")))
    return incidents.where(h < F.lit(fraction_threshold(fraction)))


def stratified_sample(incidents: DataFrame, per_group: int = 5, seed: int = 42,
                      by: str = "event_type") -> DataFrame:
    """``per_group`` rows of every group with the smallest seeded hash.

    The rank filter is trimmed per map task before the shuffle, so a large
    group never moves more than ``per_group`` rows per task.
    """
    h = seeded_digest(seed, F.col("id"))
    w = Window.partitionBy(by).orderBy(h, F.col("id"))
    return (incidents.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= per_group))


def sample_with_replacement(incidents: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` independent draws: draw d takes row number (hash(seed:d) mod N), with rows
    numbered from 0 in arrival order.

    Events are counted per poll cycle first; then only the cycles that were drawn
    from are numbered row by row.
    """
    cycles = incidents.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("_rows"))
    last = F.sum("_rows").over(Window.orderBy("fetched_at"))  # one row per poll cycle
    cycles = cycles.select(F.col("fetched_at").alias("_cycle"), (last - F.col("_rows")).alias("_first"),
                           last.alias("_last"))
    total = incidents.count()
    draws = (incidents.sparkSession.range(n if total else 0).select(
        F.col("id").alias("draw"),
        F.pmod(digest_prefix_int(seeded_digest(seed, F.col("id"))), F.lit(max(total, 1))).alias("_row")))
    drawn = cycles.join(F.broadcast(draws), (F.col("_row") >= F.col("_first"))
                        & (F.col("_row") < F.col("_last")))
    drawn = drawn.select("draw", "_cycle", (F.col("_row") - F.col("_first") + 1).alias("_place"))
    of_drawn = incidents.join(drawn.select("_cycle").distinct(),
                              F.col("fetched_at").eqNullSafe(F.col("_cycle")), "left_semi")
    placed = of_drawn.withColumn("_place", F.row_number().over(
        Window.partitionBy("fetched_at").orderBy(*ARRIVAL[1:])))
    return (placed.join(drawn, F.col("fetched_at").eqNullSafe(F.col("_cycle"))
                        & (placed["_place"] == drawn["_place"]))
            .select("draw", *INCIDENT_COLUMNS))


def event_doc(df: DataFrame) -> DataFrame:
    """Add ``doc``: the event as a JSON object without internal columns.

    Nulls are written as JSON null, ``raw_data`` is nested as parsed JSON and
    ``timestamp`` is an HTTP date in UTC.
    """
    J.allow_repeated_members(df.sparkSession)
    doc = F.struct(
        F.col("id"), F.col("event_type"), F.col("subtype"), F.col("street"), F.col("city"),
        F.col("location"), utc_http_date(F.col("timestamp")).alias("timestamp"),
        F.try_parse_json(F.col("raw_data")).alias("raw_data"))
    return df.withColumn("doc", F.to_json(doc, {"ignoreNullFields": "false"}))


def missing_field_report(incidents: DataFrame,
                         fields=("id", "event_type", "subtype", "street", "city")) -> DataFrame:
    """Rows, nulls and blank values per descriptive column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"))
        aggs.append(F.count_if(is_blank(F.col(f))).alias(f"{f}__blanks"))
    wide = incidents.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__nulls`, `{f}__blanks`" for f in fields)
    return wide.selectExpr(f"stack({len(fields)}, {stack}) AS (field, nulls, blanks)", "rows") \
        .select("field", "rows", "nulls", "blanks")


def type_subtype_matrix(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("event_type", "subtype").agg(F.count(F.lit(1)).alias("events"))


def raw_field_inventory(incidents: DataFrame) -> DataFrame:
    """Top-level members of the raw payloads: rows having each, rows where it is null.

    Payloads that are not one JSON object are skipped.
    """
    raw = F.col("raw_data")
    members = F.when(J.starts_object(raw) & J.is_whole_value(raw), F.from_json(raw, "map<string,string>"))
    J.allow_repeated_members(incidents.sparkSession)
    # Of members with one name the last counts.
    backwards = F.reverse(F.map_entries(members))
    names = F.transform(backwards, lambda m: m["key"])
    last = F.filter(backwards, lambda m, i: F.array_position(names, m["key"]) == i + 1)
    return (incidents.select(F.inline(last).alias("field", "_v"))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_v").isNull()).alias("null_rows")))


def street_hotspots(incidents: DataFrame, top: int = 10) -> DataFrame:
    """Top streets by events after folding case and spacing variants together."""
    key = fold_spacing_case(F.col("street"))
    counts = (incidents.select(key.alias("street_key"))
              .where(F.col("street_key").isNotNull() & (F.col("street_key") != ""))
              .groupBy("street_key").agg(F.count(F.lit(1)).alias("events")))
    order = [F.col("events").desc(), F.col("street_key").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "street_key", "events")


def integrity_violations(incidents: DataFrame) -> DataFrame:
    """Rows breaking the store's invariants: unique ids, at most one null id,
    valid points, and a GeoJSON location equal to [lon, lat]."""
    ids = incidents.select("id")
    dup = (ids.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") > 1).select(F.lit("duplicate_id").alias("rule"), "id", "rows"))
    nulls = (ids.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > 1)
             .select(F.lit("extra_null_id").alias("rule"), F.lit(None).cast("string").alias("id"),
                     "rows"))
    lon, lat = F.col("lon"), F.col("lat")
    bad_point = ~F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))
    point = (incidents.where(bad_point).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("invalid_point").alias("rule"), "id", "rows"))
    same_location = (F.coalesce(F.col("location.type") == "Point", F.lit(False))
                     & F.col("location.coordinates").eqNullSafe(F.array(lon, lat)))
    mismatch = (incidents.where(~same_location).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("location_mismatch").alias("rule"), "id", "rows"))
    return dup.unionByName(nulls).unionByName(point).unionByName(mismatch)


class StoreIntegrityError(RuntimeError):
    """Raised when the event store breaks one of its invariants."""


def assert_integrity(incidents: DataFrame, sample: int = 20) -> None:
    """Fail when any violation exists; the message lists up to ``sample`` of them."""
    found = integrity_violations(incidents).limit(sample).collect()
    if found:
        raise StoreIntegrityError(
            "event store violates its invariants: "
            + "; ".join(f"{r.rule} id={r.id} rows={r.rows}" for r in found))


def with_raw_fields(incidents: DataFrame) -> DataFrame:
    """Add details of the alert that only its raw payload holds, each null unless it has the
    right JSON type."""
    J.allow_repeated_members(incidents.sparkSession)
    raw = F.try_parse_json(F.col("raw_data"))
    millis = J.integer_member(raw, "$.pubMillis")
    published = F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(millis))
    return incidents.withColumns({
        "published_at": published,
        "reliability": J.integer_member(raw, "$.reliability"),
        "confidence": J.integer_member(raw, "$.confidence"),
        "report_rating": J.integer_member(raw, "$.reportRating"),
        "road_type": J.integer_member(raw, "$.roadType"),
        "description": J.text_member(raw, "$.reportDescription"),
    })


def daily_type_trend(events: DataFrame) -> DataFrame:
    """Events per (UTC day, type) with a running total per type over days.

    The running window sees one row per (day, type), so its input grows with
    the calendar, not with the number of events.
    """
    daily = (events.groupBy(utc_date(F.col("fetched_at")).alias("day"), "event_type")
             .agg(F.count(F.lit(1)).alias("events")))
    w = (Window.partitionBy("event_type").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_events", F.sum("events").over(w))


def hourly_type_profile(incidents: DataFrame) -> DataFrame:
    """Events per UTC hour of day (0-23) and type, to show when each kind of
    incident is reported; one partial aggregate over the store."""
    from alertlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
    hour = F.floor(F.pmod(F.unix_micros("fetched_at"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR)
    return (incidents.groupBy(hour.cast("int").alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))
