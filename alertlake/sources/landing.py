"""Streaming readers for landing areas.

A landing area is a folder where producers drop Parquet files; the file
source picks them up in modification order.  A path may also name a single
file; the stream then watches the file's folder for that name.  The schema is declared, so the
stream starts without inference and rejects files of another shape.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions import json as J
from alertlake.sources.schemas import REQUESTS, RESPONSES

# Times in JSON landings: ISO 8601 with microseconds and offset.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def load_json_landing(spark: SparkSession, landing: str, table: str, quarantine: str) -> DataFrame:
    """Add the feed answers in JSON text files, one object a line, to the typed responses
    table at ``table`` and return the table.

    An answer that the table has already, by poll time and sector, adds nothing.  Lines
    that are not one complete object with both are written to ``quarantine`` as they stand.
    """
    lines = spark.read.text(landing).select(
        "value", F.from_json("value", RESPONSES, JSON_TIME).alias("answer"),
        (J.is_whole_value(F.col("value")) & J.starts_object(F.col("value"))).alias("whole"))
    good = (F.col("whole") & F.col("answer.fetched_at").isNotNull()
            & F.col("answer.tile_order").isNotNull())
    lines.where(~good).select("value").write.mode("overwrite").text(quarantine)
    key = ["fetched_at", "tile_order"]
    answers = lines.where(good).select("answer.*").dropDuplicates(key)
    try:
        answers = answers.join(spark.read.schema(RESPONSES).parquet(table).select(*key), key, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    answers.select("fetched_at", "tile_order", "http_status", "body", "landed_at").write.mode(
        "append").parquet(table)
    return spark.read.schema(RESPONSES).parquet(table)


# A document as the database exports it: ids and times are wrapped in objects.
DUMPED_EVENT = (
    "id STRING, event_type STRING, subtype STRING, street STRING, city STRING, "
    "location STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>, "
    "timestamp STRUCT<`$date`: STRING>, raw_data VARIANT")


def load_store_dump(spark: SparkSession, dump: str, table: str) -> DataFrame:
    """Add the events in a dump of the document database, one JSON document a line, to the
    typed table at ``table`` and return the table.

    Events whose id the table has already, or no id if it has one without, add nothing, so
    a dump can be loaded again after a failure.  The database's own ``_id`` is left out.
    """
    J.allow_repeated_members(spark)
    point = F.col("location.coordinates")
    events = spark.read.schema(DUMPED_EVENT).json(dump, mode="FAILFAST").select(
        "id", "event_type", "subtype", "street", "city", "location",
        F.col("timestamp").getField("$date").cast("timestamp").alias("timestamp"),
        F.to_json("raw_data").alias("raw_data"),
        F.get(point, F.lit(0)).alias("lon"), F.get(point, F.lit(1)).alias("lat"))
    try:
        stored = spark.read.schema(events.schema).parquet(table).select(F.col("id").alias("_stored"))
        events = events.join(stored, F.col("id").eqNullSafe(F.col("_stored")), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    events.write.mode("append").parquet(table)
    return spark.read.schema(events.schema).parquet(table)


def read_landing(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    if "*" not in name and name.endswith(".parquet"):
        found = spark.read.schema(schema).parquet(path).select("_metadata.file_name").first()
        if found and found["file_name"] == name:
            return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def response_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landing(spark, path, RESPONSES, max_files_per_trigger)


def request_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return read_landing(spark, path, REQUESTS, max_files_per_trigger)
