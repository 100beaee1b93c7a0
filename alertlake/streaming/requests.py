"""Streaming metrics over the request log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from alertlake.sources.landing import request_stream
from alertlake.streaming.common import run, with_trigger, write_changes


def hit_rate_stream(spark: SparkSession, landing: str, changes_path: str, checkpoint: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None,
                    wait: bool = False):
    """Live cumulative requests and hits per workload.

    Copies of a request are dropped by request_id with no expiry, so a copy
    logged hours later still counts once.  Updated totals are written each
    trigger.
    """
    reqs = request_stream(spark, landing, max_files_per_trigger).dropDuplicates(["request_id"])
    totals = (reqs.groupBy("workload")
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("hits"))
              .withColumn("hit_pct", F.try_divide(F.col("hits") * 100.0, F.col("total"))))
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(write_changes(changes_path, ["workload"]))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), wait)


def key_frequency_stream(spark: SparkSession, landing: str, changes_path: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, wait: bool = False):
    """Live access count and last access per (workload, key); only the keys
    changed by a trigger are written."""
    reqs = (request_stream(spark, landing, max_files_per_trigger)
            .dropDuplicates(["request_id"]).where(F.col("item_key").isNotNull()))
    freq = (reqs.groupBy("workload", "item_key")
            .agg(F.count(F.lit(1)).alias("freq"), F.max("request_id").alias("last_access")))
    writer = (freq.writeStream.outputMode("update")
              .foreachBatch(write_changes(changes_path, ["workload", "item_key"]))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), wait)


def interval_report_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                           period: str = "30 seconds", lateness: str = "3 hours",
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None, wait: bool = False):
    """Requests and mean pause per workload and period, each period emitted
    once after the watermark (``lateness`` behind the largest ts) passes it.

    Copies are dropped on (request_id, ts) within the watermark, so that
    state expires together with the windows.
    """
    reqs = (request_stream(spark, landing, max_files_per_trigger)
            .withWatermark("ts", lateness)
            .dropDuplicates(["request_id", "ts"]))
    report = (reqs.groupBy("workload", F.window("ts", period).alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.coalesce(F.avg("interval_ms") / 1000.0, F.lit(0.0)).alias("mean_interval_s"))
              .select("workload", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "requests", "mean_interval_s"))
    writer = (report.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(with_trigger(writer, trigger).start(), wait)
