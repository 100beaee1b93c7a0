"""Trigger handling and the change-table sink shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alertlake.sources.store import ChangeTable

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    """Block until an availableNow query has drained its input, when asked to."""
    if wait:
        query.awaitTermination()
    return query


def write_changes(path: str, keys: Sequence[str]):
    """foreachBatch sink: add the rows updated in a micro-batch to the change table at
    ``path`` (a replayed batch replaces its own rows)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        ChangeTable(batch.sparkSession, path, batch.schema, keys).write(batch, batch_id)
    return sink


def latest_values(spark: SparkSession, path: str, schema: str,
                  keys: Sequence[str]) -> DataFrame:
    """Current value of every key in a change table."""
    return ChangeTable(spark, path, schema, keys).read()
