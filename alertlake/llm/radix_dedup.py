"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Texts are split by their length and first bytes, the groups by the bytes that
follow, and so on.  A group is done when one text is left in it or when its
texts have ended: then they are equal, byte for byte, and no digest is needed.
Each round reads a longer run of bytes, so even long texts take few rounds,
and only texts that still share everything so far are shuffled.

Copies within one batch of a task are split off the same way before anything
is shuffled.  A text with a billion copies then takes one row for each batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from alertlake.session import cut_lineage, fresh_path

FIRST_BYTES = 32
GROWTH = 16


def runs() -> Iterator[tuple[int, int]]:
    """(start, length) of the bytes that each round looks at."""
    start, length = 0, FIRST_BYTES
    while True:
        yield start, length
        start, length = start + length, length * GROWTH


def equal_texts(texts: list[bytes]) -> list[list[int]]:
    """The positions of equal texts, group by group."""
    done, going = [], [list(range(len(texts)))]
    for start, length in runs():
        split = defaultdict(list)
        for number, members in enumerate(going):
            for i in members:
                split[number, len(texts[i]), texts[i][start: start + length]].append(i)
        going = []
        for (_, size, _), members in split.items():
            (done if len(members) == 1 or size <= start + length else going).append(members)
        if not going:
            return done


def collapse_copies(docs: DataFrame) -> DataFrame:
    """Write and reread one row for each distinct text of a batch: its number ``id``,
    the ``doc_ids`` of its copies from the largest down, nulls last, and the whole
    ``row`` with the largest ``doc_id``."""
    schema = StructType([StructField("id", LongType()), StructField("doc_ids", ArrayType(LongType())),
                         StructField("row", docs.schema)])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = batch.column("row")
            ids = rows.field("doc_id").to_pylist()
            texts = rows.field("text").fill_null("").cast(pa.binary()).to_pylist()
            groups = equal_texts(texts)
            for members in groups:
                members.sort(key=lambda i: (ids[i] is None, -(ids[i] or 0)))
            yield pa.RecordBatch.from_arrays([
                pa.array([next(numbers) for _ in groups], pa.int64()),
                pa.array([[ids[i] for i in members] for members in groups], pa.list_(pa.int64())),
                rows.take(pa.array([members[0] for members in groups], pa.int64())),
            ], ["id", "doc_ids", "row"])

    path = fresh_path(docs.sparkSession, "collapsed-copies")
    docs.select(F.struct("*").alias("row")).mapInArrow(collapsed, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def equal_groups(texts: DataFrame) -> DataFrame:
    """``id`` and ``group`` of the rows whose ``text`` (binary) occurs more than once; a
    group is named by its smallest ``id``."""
    found = None
    going = None
    for start, length in runs():
        run = texts.where(F.octet_length("text") > start) if start else texts
        run = run.select("id", F.octet_length("text").alias("size"),
                         F.substring("text", start + 1, length).alias("run"))
        run = run.join(going, "id") if going is not None else run.withColumn("group", F.lit(0))
        same = Window.partitionBy("group", "size", "run")
        split = cut_lineage(
            run.select("id", F.min("id").over(same).alias("group"), F.count("id").over(same)
                       .alias("members"), (F.col("size") <= start + length).alias("ended"))
            .where("members > 1").select("id", "group", "ended"))
        ended = split.where("ended").select("id", "group")
        found = ended if found is None else found.unionByName(ended)
        going = split.where("not ended").select("id", "group")
        if going.isEmpty():
            return found


def duplicate_groups(copies: DataFrame) -> DataFrame:
    """For each row of ``collapse_copies``: ``id``, ``doc_ids``, ``keep_id`` (the largest
    ``doc_id`` with the text), ``group_size`` and whether this row ``holds`` the one to keep."""
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    groups = equal_groups(copies.select("id", text.alias("text")))
    rows = (copies.select("id", "doc_ids").join(groups, "id", "left")
            .withColumn("group", F.coalesce("group", "id")))
    same = Window.partitionBy("group")
    best = same.orderBy(F.col("doc_ids")[0].desc_nulls_last(), "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "id", "doc_ids", F.first(F.col("doc_ids")[0]).over(best).alias("keep_id"),
        F.sum(F.size("doc_ids")).over(same).alias("group_size"),
        (F.first("id").over(best) == F.col("id")).alias("holds"))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Reads ``doc_id`` and ``text``; null counts as empty.  Of equal texts exactly one
    row is kept, one with the largest ``doc_id``, also if that id is repeated.
    """
    copies = collapse_copies(docs.select("doc_id", "text"))
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    digests = copies.select("id", F.sha2(text, 256).alias("text_sha256"))
    # The join deals rows by ``id``, so the copies of one text are listed by many tasks.
    rows = duplicate_groups(copies).join(digests, "id")
    return rows.select("*", F.posexplode("doc_ids").alias("place", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("holds") & (F.col("place") == 0)).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one whole row for each distinct text, as ``mark_duplicates`` keeps it."""
    copies = collapse_copies(docs)
    dropped = duplicate_groups(copies).where(~F.col("holds")).select("id")
    return copies.join(dropped, "id", "left_anti").select("row.*")
