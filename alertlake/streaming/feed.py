"""Streaming ingestion of feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import feed
from alertlake.plans.feed import record_landing, staging_path
from alertlake.sources.landing import read_landing, response_stream
from alertlake.sources.schemas import INCIDENTS
from alertlake.sources.store import EventStore
from alertlake.streaming.common import run, with_trigger, write_changes

FIRST_SIGHTING_COLUMNS = ["id", "fetched_at", "tile_order", "pos", "event_type", "lon", "lat"]


def ingest_stream(spark: SparkSession, landing: str, store: EventStore, out_root: str,
                  checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, wait: bool = False):
    """Ingest every micro-batch of landed responses into ``store``.

    Each micro-batch runs the batch ingestion with the micro-batch id as the
    store batch, so one that is replayed after a crash rewrites its own batch
    folder instead of appending twice.

    The checkpointed state counts how often each id was seen, and the first micro-batch
    counts the ids of the store's base as well.  An id is new if its count is that of the
    micro-batch alone.  So no micro-batch reads the stored ids, however many there are.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        path = staging_path(out_root, batch_id)
        batch.write.mode("overwrite").parquet(path)
        staged = batch.sparkSession.read.schema(batch.schema).parquet(path)
        landed = staged.where("times_seen IS NULL").drop("times_seen")
        seen = staged.where("times_seen IS NOT NULL").select("id", "times_seen")
        new = feed.events_never_seen(feed.valid_sightings(feed.sightings(landed)), seen)
        record_landing(landed, new, store, out_root, batch_id)

    store.claim(checkpoint)
    landed = feed.landed_alerts(response_stream(spark, landing, max_files_per_trigger))
    ids = feed.valid_sightings(feed.sightings(landed)).select("id")
    for path in store.base_paths:
        ids = ids.union(read_landing(spark, path, INCIDENTS).select("id"))
    seen = ids.groupBy("id").agg(F.count(F.lit(1)).alias("times_seen"))
    writer = (landed.unionByName(seen, allowMissingColumns=True)
              .writeStream.outputMode("update").foreachBatch(ingest)
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), wait)


def first_sighting_stream(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None,
                          wait: bool = False):
    """Emit each valid alert id once, however late it recurs.

    Seen ids are kept in the checkpointed state store without expiry (all
    null ids count as one id); each new id is appended to ``out_path``.
    """
    sights = feed.valid_sightings(feed.sightings(response_stream(spark, landing,
                                                                 max_files_per_trigger)))
    firsts = sights.dropDuplicates(["id"]).select(*FIRST_SIGHTING_COLUMNS)
    writer = (firsts.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(with_trigger(writer, trigger).start(), wait)


def _distinct_outcomes(stream: DataFrame) -> DataFrame:
    """Classify each response and drop later copies of it (state keeps keys)."""
    return (feed.classify(stream)
            .select("fetched_at", "tile_order", "outcome", "alerts")
            .dropDuplicates(feed.RESPONSE_KEY))


def outcome_counts_stream(spark: SparkSession, landing: str, changes_path: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None, wait: bool = False):
    """Live count of distinct responses per (sector, outcome); the counts
    updated by each trigger are written to ``changes_path``."""
    counts = (_distinct_outcomes(response_stream(spark, landing, max_files_per_trigger))
              .groupBy("tile_order", "outcome").agg(F.count(F.lit(1)).alias("responses")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(write_changes(changes_path, ["tile_order", "outcome"]))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), wait)


def fetch_totals_stream(spark: SparkSession, landing: str, changes_path: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, wait: bool = False):
    """Live alerts fetched per (cycle, sector) and per cycle (tile_order null).

    No watermark: a response may land hours after its cycle and still counts.
    Each response contributes one row to its sector total and one to its
    cycle total, so a plain streaming aggregation keeps both levels.
    """
    outcomes = _distinct_outcomes(response_stream(spark, landing, max_files_per_trigger))
    levels = F.array(F.col("tile_order"), F.lit(None).cast("int"))
    both = outcomes.select("fetched_at", F.explode(levels).alias("tile_order"), "alerts")
    totals = both.groupBy("fetched_at", "tile_order").agg(
        F.sum("alerts").cast("bigint").alias("fetched"))
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(write_changes(changes_path, feed.RESPONSE_KEY))
              .option("checkpointLocation", checkpoint))
    return run(with_trigger(writer, trigger).start(), wait)
