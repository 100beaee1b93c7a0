"""Running totals and dense row numbers that scale past a handful of groups.

A window partitioned by a low-cardinality column (two cache workloads, one
whole table) sends each group to a single task.  This helper instead range-
partitions the rows on (group, order), takes the running total inside each
range, and adds the totals of the earlier ranges of the same group.

Spark picks range boundaries from a sample, and would pick others for another
plan.  The ranged rows are therefore written to the checkpoint folder, and both
the local sums and the totals read them from there.  Callers pass narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.session import cut_lineage


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  value: Column, out_col: str, num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: sum of ``value`` over rows of the same group up to and
    including this one in ``order`` (which must be a total order per group).
    """
    n = _num_ranges(df, num_ranges)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = cut_lineage(df.withColumn("_val", value)
                         .repartitionByRange(n, *keys)
                         .withColumn("_range", F.spark_partition_id()))
    local_w = (Window.partitionBy(*group_cols, "_range").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_val").over(local_w))
    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum("_val").alias("_range_total"))
    offset_w = (Window.partitionBy(*group_cols).orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_range",
                            F.coalesce(F.sum("_range_total").over(offset_w), F.lit(0))
                            .alias("_offset"))
    joined = local.join(F.broadcast(offsets), [*group_cols, "_range"], "left")
    return (joined.withColumn(out_col, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_val", "_range", "_local", "_offset"))
