"""Prepares a document table for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` writes the result of each stage to
shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm import jobs, mixing, packing, quality, radix_dedup, simhash
from alertlake.session import fresh_path
from alertlake.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts.  It learns from the labelled ones."""
    model = jobs.quality_model(docs, spark.read.parquet(table_path(root, "labels")))
    return docs.where(quality.quality_score("text", model) >= jobs.KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each distinct text."""
    return radix_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest id, or any row if
    none has an id.  Ids may be missing or repeated, so rows get keys of their own, which
    are written with them to stay the same."""
    path = fresh_path(spark, "keyed-documents")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    found = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    found = found.select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = (found.join(rows.select("key", "row.doc_id"), "key")
            .groupBy("component_id").agg(F.min_by("key", order).alias("key")))
    # Once the dropped keys are written, Spark knows their size and need not shuffle texts for few.
    path = fresh_path(spark, "dropped-keys")
    found.join(kept, "key", "left_anti").select("key").write.parquet(path)
    return rows.join(spark.read.parquet(path), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in mixed order; small sources are read again until the largest ends."""
    return mixing.mix_sources(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), end_id=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
