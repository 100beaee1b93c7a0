"""Feed ingestion: outcomes, alert sightings, validation and first-wins dedup.

A landed response is one poll of one sector in one cycle.  Its body is JSON
text whose ``alerts`` array holds the alerts.  Responses may be delivered more
than once as identical rows; every operator here gives the same answer with or
without such copies, and none of them shuffles the raw bodies just to drop the
copies: copies are dropped on narrow keys after parsing.

Arrival order of a sighting is ``(fetched_at, tile_order, pos)``: poll cycle,
sector, index in the alerts array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions import json as J
from alertlake.functions.geo import valid_point
from alertlake.functions.time import MICROS_PER_HOUR, seconds_between, utc_date, utc_floor
from alertlake.session import fresh_path

ARRIVAL = ["fetched_at", "tile_order", "pos"]
RESPONSE_KEY = ["fetched_at", "tile_order"]

OK, EMPTY, HTTP_ERROR, MALFORMED = "ok", "empty", "http_error", "malformed"

SIGHTING_COLUMNS = ["fetched_at", "tile_order", "pos", "id", "event_type", "subtype",
                    "street", "city", "lon", "lat", "timestamp", "raw_data"]

# Reasons a sighting is refused by the store's point validation.
MISSING, NOT_NUMBER, OUT_OF_RANGE = "missing", "not_number", "out_of_range"


def status_ok() -> Column:
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def _answers(responses: DataFrame, name: str) -> DataFrame:
    """The responses without their bodies, but with ``_array``, the array of that name in an
    answer, and ``_size``: 0 when the array is absent or null, SQL null when the body is not
    one JSON object or the member is something else.

    Each body is parsed once: as the element of an array that is then exploded, the parsed
    form is a column, which Spark doesn't work out again for each use.
    """
    J.allow_repeated_members(responses.sparkSession)
    body, parsed = F.col("body"), F.col("_parsed")
    once = responses.select(
        *(c for c in responses.columns if c != "body"),
        F.explode(F.array(F.when(status_ok() & J.starts_object(body), J.parse_whole(body)))).alias("_parsed"))
    array = F.try_variant_get(parsed["both"], f"$[0].{name}", "array<variant>")
    found = F.try_variant_get(parsed["both"], f"$[0].{name}", "variant")
    size = F.coalesce(F.array_size(array), F.when(found.isNull() | J.is_json_null(found), 0))
    return once.select("*", array.alias("_array"), F.when(J.is_whole(parsed), size).alias("_size")).drop("_parsed")


def _with_outcome(answers: DataFrame) -> DataFrame:
    outcome = (F.when(~status_ok(), F.lit(HTTP_ERROR))
               .when(F.col("_size").isNull(), F.lit(MALFORMED))
               .when(F.col("_size") == 0, F.lit(EMPTY))
               .otherwise(F.lit(OK)))
    return answers.withColumns({"outcome": outcome, "alerts": F.coalesce("_size", F.lit(0))})


def classify(responses: DataFrame) -> DataFrame:
    """Replace the body by ``outcome`` and ``alerts``, the number of alerts in an ok response."""
    return _with_outcome(_answers(responses, "alerts")).drop("_size", "_array")


def members_of_array(responses: DataFrame, name: str) -> DataFrame:
    """``pos`` and ``element`` of an array in the bodies that are JSON objects."""
    held = F.when(F.col("_size") > 0, F.col("_array"))
    return _answers(responses, name).select(*RESPONSE_KEY, F.posexplode(held).alias("pos", "element"))


def without_copies(responses: DataFrame) -> DataFrame:
    """The responses, read from files, with one row for each that was delivered repeatedly.

    Copies are found by key and known by file and row, so no body is shuffled.  They are few
    and written first; knowing their size, Spark can send them to the responses.
    """
    spark, path = responses.sparkSession, fresh_path(responses.sparkSession, "repeated-responses")
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = (responses.select(*RESPONSE_KEY, row.alias("_row")).groupBy(*RESPONSE_KEY)
                .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    repeated.drop("_n").write.parquet(path)
    return (responses.withColumn("_row", row).join(spark.read.parquet(path), RESPONSE_KEY, "left")
            .where(F.col("_first").isNull() | (F.col("_first") == F.col("_row")))
            .select(*responses.columns))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """One row per distinct response: http_status, outcome and alert count.

    ``responses`` may also be the parsed alerts of ``landed_alerts``.  Copies are dropped
    among the narrow outcome columns.
    """
    found = classify(responses) if "body" in responses.columns else responses
    return (found.select("fetched_at", "tile_order", "http_status", "outcome", "alerts")
            .dropDuplicates(RESPONSE_KEY))


def sightings(landed: DataFrame) -> DataFrame:
    """One row per element of ``alerts`` of every ok response, copies included.

    ``landed`` holds responses or the parsed alerts of ``landed_alerts``.  A response
    delivered twice yields its sightings twice; callers that emit sightings drop copies on
    the arrival key.
    """
    found = landed_alerts(landed) if "body" in landed.columns else landed
    return found.where(F.col("pos").isNotNull()).select(*SIGHTING_COLUMNS, "reason")


def landed_alerts(responses: DataFrame) -> DataFrame:
    """The alerts of all responses beside the outcome of each, from one parse of its body.
    A response without alerts has one row without ``pos``.

    Adds normalized members (text only when the member is a JSON string,
    coordinates only when JSON numbers), ``raw_data`` (the element as JSON
    text), ``timestamp`` (= fetched_at) and ``reason`` (null when the point is
    valid).
    """
    a, x, y = F.col("element"), F.col("_x"), F.col("_y")
    held = F.when(F.col("_size") > 0, F.col("_array"))
    exploded = (_with_outcome(_answers(responses, "alerts"))
                .select(*RESPONSE_KEY, "http_status", "outcome", "alerts",
                        F.posexplode_outer(held).alias("pos", "element"))
                .withColumn("raw_data", F.to_json(a))
                .withColumn("_x", J.member(a, "$.location.x"))
                .withColumn("_y", J.member(a, "$.location.y")))
    lon = F.when(J.is_number(x), F.variant_get(x, "$", "double"))
    lat = F.when(J.is_number(y), F.variant_get(y, "$", "double"))
    missing = x.isNull() | y.isNull() | J.is_json_null(x) | J.is_json_null(y)
    reason = (F.when(missing, F.lit(MISSING))
              .when(~J.is_number(x) | ~J.is_number(y), F.lit(NOT_NUMBER))
              .when(~valid_point(lon, lat), F.lit(OUT_OF_RANGE)))
    return exploded.select(
        "fetched_at", "tile_order", F.col("pos").cast("int").alias("pos"),
        J.text_member(a, "$.uuid").alias("id"),
        J.text_member(a, "$.type").alias("event_type"),
        J.text_member(a, "$.subtype").alias("subtype"),
        J.text_member(a, "$.street").alias("street"),
        J.text_member(a, "$.city").alias("city"),
        lon.alias("lon"), lat.alias("lat"),
        F.col("fetched_at").alias("timestamp"),
        "raw_data",
        reason.alias("reason"), "http_status", "outcome", "alerts")


def alert_sightings(responses: DataFrame) -> DataFrame:
    """Distinct sightings in the published column order.  ``responses`` is read from files."""
    return sightings(without_copies(responses)).select(*SIGHTING_COLUMNS)


def rejected_alerts(sights: DataFrame) -> DataFrame:
    """Sightings whose point the store refuses, with the reason; copies dropped."""
    return (sights.where(F.col("reason").isNotNull())
            .select("fetched_at", "tile_order", "pos", "id", "reason", "raw_data")
            .dropDuplicates(ARRIVAL))


def valid_sightings(sights: DataFrame) -> DataFrame:
    return sights.where(F.col("reason").isNull())


def first_sighting(valid: DataFrame) -> DataFrame:
    """Earliest valid sighting per id; all null ids form one group.

    Validation runs before this step, so a refused sighting never claims its
    id.  ``row_number() == 1`` lets Spark trim every group to one row inside
    each map task before the shuffle (WindowGroupLimit), which keeps hot ids
    and the null-id group from concentrating rows in one reducer.
    """
    w = Window.partitionBy("id").orderBy(*ARRIVAL)
    return (valid.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def to_incident(df: DataFrame) -> DataFrame:
    """Store layout of a sighting: GeoJSON point and the incident column order."""
    location = F.struct(F.lit("Point").alias("type"),
                        F.array(F.col("lon"), F.col("lat")).alias("coordinates"))
    return df.select("id", "event_type", "subtype", "street", "city",
                     location.alias("location"), "timestamp", "raw_data",
                     "lon", "lat", "fetched_at", "tile_order", "pos")


def new_events(first: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Rows of ``first`` whose id is not stored yet; a null id matches a null id.

    Only the id column of the store is read, and the store is never changed.
    """
    stored = stored_ids.select(F.col("id").alias("_stored_id"))
    return first.join(stored, first["id"].eqNullSafe(stored["_stored_id"]), "left_anti")


def events_never_seen(valid: DataFrame, seen: DataFrame) -> DataFrame:
    """The first of the ``valid`` sightings of each id that was never seen before them.

    ``seen`` has for each of their ids ``times_seen``, the sightings so far with these.
    """
    now = valid.groupBy("id").agg(F.count(F.lit(1)).alias("_now")).withColumnRenamed("id", "_id")
    new = (now.join(seen, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_now") == F.col("times_seen")))
           .select("_id"))
    first = first_sighting(valid)
    return first.join(new, first["id"].eqNullSafe(new["_id"]), "left_semi")


def cycle_totals(outcomes: DataFrame) -> DataFrame:
    """Alerts fetched per (cycle, sector), plus one total row per cycle.

    The per-cycle total carries a null tile_order.  Failed responses count 0.
    """
    return (outcomes
            .groupingSets([["fetched_at", "tile_order"], ["fetched_at"]],
                          "fetched_at", "tile_order")
            .agg(F.sum("alerts").cast("bigint").alias("fetched"))
            .select("fetched_at", "tile_order", "fetched"))


def insert_outcomes(outcomes: DataFrame, sights: DataFrame, appended: DataFrame) -> DataFrame:
    """Per response: sightings inserted, skipped as duplicate, or rejected.

    Every distinct sighting is exactly one of the three.  Responses without
    sightings appear with zeros.
    """
    labels = (sights.select(*ARRIVAL, F.col("reason").isNotNull().alias("_invalid"))
              .dropDuplicates(ARRIVAL))
    inserted = appended.select(*ARRIVAL).withColumn("_inserted", F.lit(True))
    labelled = labels.join(inserted, ARRIVAL, "left")
    counts = (labelled.groupBy(*RESPONSE_KEY)
              .agg(F.count_if(F.col("_inserted").isNotNull()).alias("inserted"),
                   F.count_if(F.col("_inserted").isNull() & ~F.col("_invalid")).alias("duplicate"),
                   F.count_if(F.col("_invalid")).alias("invalid")))
    return (outcomes.select(*RESPONSE_KEY)
            .join(counts, RESPONSE_KEY, "left")
            .select(*RESPONSE_KEY,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("inserted", "duplicate", "invalid")]))


def alert_lifetimes(valid: DataFrame) -> DataFrame:
    """First and last cycle, cycles, sightings and sectors per non-null id.

    Sightings of one cycle are collected as a set, at most one alert's entries in
    each sector's answer, so a response delivered twice does not count twice.
    """
    return (valid.where(F.col("id").isNotNull())
            .groupBy("id", "fetched_at")
            .agg(F.collect_set(F.struct("tile_order", "pos")).alias("_seen"))
            .groupBy("id")
            .agg(F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("cycles"),
                 F.sum(F.size("_seen")).alias("sightings"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("_seen.tile_order"))))
                 .cast("bigint").alias("tiles")))


def alert_revisions(valid: DataFrame) -> DataFrame:
    """Ids whose valid sightings carry two or more distinct non-null types."""
    order = F.struct(*ARRIVAL)
    return (valid.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by("event_type", order).alias("first_type"),
                 F.max_by("event_type", order).alias("last_type"),
                 F.count_distinct("event_type").alias("types"))
            .where(F.col("types") >= 2))


def edge_double_reports(valid: DataFrame) -> DataFrame:
    """Alerts returned by two or more sectors in one cycle."""
    return (valid.where(F.col("id").isNotNull())
            .groupBy("fetched_at", "id")
            .agg(F.count_distinct("tile_order").alias("tiles"),
                 F.min("tile_order").alias("min_tile"),
                 F.max("tile_order").alias("max_tile"),
                 F.min_by(F.struct("lon", "lat"), F.struct("tile_order", "pos")).alias("_p"))
            .where(F.col("tiles") >= 2)
            .select("fetched_at", "id", "tiles", "min_tile", "max_tile",
                    F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat")))


def feed_health_hourly(outcomes: DataFrame) -> DataFrame:
    """Outcome counts and alerts per (UTC hour, sector)."""
    o = F.col("outcome")
    return (outcomes.withColumn("hour", utc_floor(F.col("fetched_at"), MICROS_PER_HOUR))
            .groupBy("hour", "tile_order")
            .agg(F.count("*").alias("responses"),
                 F.count_if(o == OK).alias("ok"),
                 F.count_if(o == EMPTY).alias("empty"),
                 F.count_if(o == HTTP_ERROR).alias("http_error"),
                 F.count_if(o == MALFORMED).alias("malformed"),
                 F.sum("alerts").cast("bigint").alias("alerts")))


def landing_delay(responses: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per sector: responses, mean and max delay from poll to landing, late count."""
    delay = seconds_between(F.col("landed_at"), F.col("fetched_at"))
    return (responses.select(*RESPONSE_KEY, "landed_at")
            .dropDuplicates(RESPONSE_KEY)
            .withColumn("_d", delay)
            .groupBy("tile_order")
            .agg(F.count("*").alias("responses"),
                 F.avg("_d").alias("mean_delay_s"),
                 F.max("_d").alias("max_delay_s"),
                 F.count_if(F.col("_d") > late_after_s).alias("late")))


def approx_distinct_alerts_daily(valid: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ids per UTC day.

    DataSketches HLL (2**lg_k buckets, about 0.4% relative standard error at
    lg_k 16); daily sketches can be merged into weekly or monthly counts.
    """
    return (valid.where(F.col("id").isNotNull())
            .groupBy(utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double")
                 .alias("alerts")))

