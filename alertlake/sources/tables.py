"""Batch readers for the tables under one root folder.

A root holds one Parquet dataset per table, named ``<table>.parquet``.  Every
read declares its schema, so a missing or renamed column fails at analysis
time instead of producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_size(table: DataFrame) -> tuple[int, int, int]:
    """Rows, files and bytes of a table that is read from files."""
    files = table.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.count(F.lit(1)).alias("rows"))
    total = files.agg(F.sum("rows"), F.count(F.lit(1)), F.sum("file_size")).first()
    return total[0] or 0, total[1], total[2] or 0


class Tables:
    """Lazy access to the tables of one root: ``Tables(spark, root).requests``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
