"""Parquet layouts for the event store and for published snapshots.

``EventStore`` is append-only: a base dataset (the store as built so far)
plus one folder ``batch_id=N`` per ingested landing.  A batch is always
written with overwrite, and new ids are checked only against the base and
batches below N, so replaying batch N after a failure rewrites the same rows
instead of appending them twice or replacing them with nothing.  This assumes
one writer per store: a stream claims the store for its checkpoint, and one
with another checkpoint, whose batches would start at 0 again, is refused.

``VersionedTable`` writes every snapshot to a new folder and then adds a small
pointer file; readers follow the newest pointer, so they never see a half
written snapshot, nor none.  Older versions stay for readers still using them.

``ChangeTable`` keeps rows by key and stores only those that changed, so that an
update costs as much as it changes.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertlake.sources.schemas import INCIDENT_COLUMNS, INCIDENTS

POINTER = "_CURRENT"
OWNER = "_OWNER"


def _missing(error: AnalysisException) -> bool:
    """Whether there is nothing at the path yet; any other error must surface."""
    return error.getCondition() == "PATH_NOT_FOUND"


class EventStore:
    def __init__(self, spark: SparkSession, root: str, base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = tuple(base_paths)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={int(batch_id)}"

    def _batches(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(INCIDENTS + ", batch_id BIGINT")
                    .parquet(self.root))
        except AnalysisException as error:
            if not _missing(error):
                raise
            return None

    def claim(self, checkpoint: str) -> None:
        """Make the stream with this checkpoint the store's only one."""
        path = f"{self.root}/{OWNER}"
        try:
            owner = self.spark.read.text(path).first()["value"]
        except AnalysisException as error:
            if not _missing(error):
                raise
            if self._batches() is not None:
                raise RuntimeError(f"{self.root} has batches that no stream wrote") from None
            (self.spark.createDataFrame([(checkpoint,)], "value STRING").coalesce(1)
             .write.text(path))
            return
        if owner != checkpoint:
            raise RuntimeError(f"{self.root} belongs to the stream with checkpoint {owner}")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """All stored events, or those stored before ``before_batch``."""
        parts = [self.spark.read.schema(INCIDENTS).parquet(*self.base_paths)] \
            if self.base_paths else []
        batches = self._batches()
        if batches is not None:
            if before_batch is not None:
                batches = batches.where(F.col("batch_id") < int(before_batch))
            parts.append(batches.select(*INCIDENT_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], INCIDENTS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def next_batch(self) -> int:
        """The number after the last batch, from 1."""
        batches = self._batches()
        last = batches.agg(F.max("batch_id")).first()[0] if batches is not None else None
        return (last or 0) + 1

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Write ``events`` as batch ``batch_id`` (replacing a failed attempt)."""
        path = self.batch_path(batch_id)
        events.select(*INCIDENT_COLUMNS).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(INCIDENTS).parquet(path)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_path(self) -> str | None:
        try:
            pointers = self.spark.read.text(f"{self.root}/{POINTER}")
        except AnalysisException as error:
            if not _missing(error):
                raise
            return None
        newest = pointers.agg(F.max("value")).first()[0]
        return newest.split(" ", 1)[1] if newest else None

    def read(self, schema: str | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def publish(self, df: DataFrame, expected_rows: int | None = None,
                schema: str | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write a new version, verify its row count, then switch readers to it.

        ``check`` gets the written version; if it raises, readers stay with the last one."""
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        written = reader.parquet(path)
        if expected_rows is not None:
            got = written.count()
            if got != expected_rows:
                raise RuntimeError(
                    f"refusing to publish {path}: {got} rows written, {expected_rows} expected")
        if check:
            check(written)
        pointer = f"{time.time_ns():020d} {path}"
        (self.spark.createDataFrame([(pointer,)], "value STRING").coalesce(1)
         .write.mode("append").text(f"{self.root}/{POINTER}"))
        return written


class ChangeTable:
    """Rows by key, written as numbered batches of the rows that changed.

    ``fold`` batches share a folder, and each folder but the first starts with the whole
    state before it, under the number of the batch before.  So one folder holds the current
    rows, and neither readers nor writers read more files the longer the table is kept.
    Older folders serve readers that began with them, and may be deleted.

    Batches are numbered from 0 without gaps.  Writing one again replaces it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType,
                 keys: Sequence[str], fold: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.fold = fold

    def _batches(self) -> dict[int, set[int]]:
        """The batch numbers in each folder, from the names of the files alone."""
        try:
            files = self.spark.read.schema(self.schema).parquet(self.root).inputFiles()
        except AnalysisException as error:
            if not _missing(error):
                raise
            return {}
        found: dict[int, set[int]] = {}
        for file in files:
            group, batch = re.search(r"group=(\d+)/batch_id=(\d+)/[^/]*$", file).groups()
            found.setdefault(int(group), set()).add(int(batch))
        return found

    def next_batch(self) -> int:
        return max((max(held) for held in self._batches().values()), default=-1) + 1

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store the new rows of the keys that changed, at most one for each key."""
        group = batch_id // self.fold
        if group and batch_id % self.fold == 0:
            self._put(self._current(group - 1), group, batch_id - 1)
        self._put(changes, group, batch_id)

    def _put(self, rows: DataFrame, group: int, batch_id: int) -> None:
        (rows.select(*self.schema.names).write.mode("overwrite")
         .parquet(f"{self.root}/group={group}/batch_id={batch_id}"))

    def _current(self, group: int) -> DataFrame:
        rows = (self.spark.read.schema(StructType([*self.schema.fields]).add("batch_id", "long"))
                .parquet(f"{self.root}/group={group}"))
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return (rows.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1")
                .select(*self.schema.names))

    def read(self) -> DataFrame:
        """The current row of every key."""
        # A folder counts once it has its own first batch: then the state before it is whole.
        ready = {g: held for g, held in self._batches().items() if g * self.fold in held}
        if not ready:
            return self.spark.createDataFrame([], self.schema)
        group = max(ready)
        if len(ready[group]) == 1:  # no key is there twice
            return (self.spark.read.schema(self.schema).parquet(f"{self.root}/group={group}")
                    .select(*self.schema.names))
        return self._current(group)
