"""Synthetic request logs for load tests, drawn from stored events.

Every random choice is a seeded hash of the request's number, so the same seed
gives the same log on any partitioning, and requests are made independently
of one another in all tasks.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.hashing import HASH_SPAN, digest_prefix_int, seeded_digest

ID_BUCKETS = 4096
RUN_REQUESTS = 100_000  # requests that are counted together


def numbered_ids(ids: DataFrame) -> DataFrame:
    """Distinct non-null ``id`` values with a gapless ``number`` from 0.

    Ids are ranked within hash buckets, which follow one another.
    """
    bucketed = (ids.where("id IS NOT NULL").select("id").distinct()
                .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))))
    sizes = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows"))
                          .alias("before"))  # ID_BUCKETS rows at most
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
    return (bucketed.withColumn("rank", rank).join(F.broadcast(before), "bucket")
            .select("id", (F.col("before") + F.col("rank") - 1).alias("number")))


def with_reuse(requests: DataFrame, chance: float, recent: int, seed: int) -> DataFrame:
    """Add ``reused`` and ``origin``, the request whose key each of the requests takes.

    ``requests`` has a gapless ``request_no`` from 1.  With the given chance a request
    takes the key of one of the ``recent`` latest fresh requests before it;
    fresh requests, the first one among them, are their own origin.
    """
    number = F.col("request_no")
    drawn = requests.select(
        "request_no", F.floor(number / RUN_REQUESTS).alias("run"),
        ((number > 1) & (_fraction(seed, "reuse", number) < chance)).alias("reused"))
    fresh = F.when(F.col("reused"), 0).otherwise(1)
    runs = drawn.groupBy("run").agg(F.sum(fresh).alias("fresh"))
    before = runs.select("run", (F.sum("fresh").over(Window.orderBy("run")) - F.col("fresh"))
                         .alias("before"))  # one row for each RUN_REQUESTS requests
    counted = drawn.withColumn("fresh", F.sum(fresh).over(
        Window.partitionBy("run").orderBy("request_no"))).join(before, "run")
    so_far = F.col("before") + F.col("fresh")
    back = F.floor(_fraction(seed, "recent", number) * F.least(so_far, F.lit(recent)))
    counted = counted.select("request_no", "reused", so_far.alias("so_far"), (so_far - back).alias("taken"))
    origins = counted.where("NOT reused").select(
        F.col("so_far").alias("taken"), F.col("request_no").alias("origin"))
    again = counted.where("reused").join(origins, "taken").select("request_no", "reused", "origin")
    return again.unionByName(counted.where("NOT reused").select(
        "request_no", "reused", number.alias("origin")))


def request_log(events: DataFrame, n: int, seed: int = 42, reuse: float = 0.25,
                recent: int = 12) -> DataFrame:
    """``workload``, ``request_no`` (1 to ``n``), ``item_key``, ``reused`` and ``interval_ms``.

    The workload 'uniform' asks for any stored event each time and pauses for 1 to
    3 seconds.  'normal' repeats recent keys and pauses for 2.5 seconds on average,
    normally distributed.  Ids are drawn with equal chances, null ids never;
    without any id there are no requests.
    """
    ids = numbered_ids(events)
    total = ids.count()
    requests = events.sparkSession.range(1, (n if total else 0) + 1).select(F.col("id").alias("request_no"))
    uniform = requests.select("request_no", F.lit(False).alias("reused"), F.col("request_no").alias("origin"))
    both = uniform.withColumn("workload", F.lit("uniform")).unionByName(
        with_reuse(requests, reuse, recent, seed).withColumn("workload", F.lit("normal")))
    workload, number = F.col("workload"), F.col("request_no")
    key = F.pmod(_draw(seed, F.concat(workload, F.lit(":key")), F.col("origin")), F.lit(max(total, 1)))
    even = _fraction(seed, "pause", number)
    bell = F.sqrt(-2 * F.log(1 - even)) * F.cos(2 * pi * _fraction(seed, "angle", number))
    pause = F.when(workload == "uniform", 1000 + F.floor(even * 2001)).otherwise(
        F.greatest(F.round(2500 + 600 * bell), F.lit(0)))
    return (both.withColumn("number", key).join(ids, "number")
            .select("workload", "request_no", F.col("id").alias("item_key"), "reused",
                    pause.cast("bigint").alias("interval_ms")))


def _draw(seed: int, purpose: Column, number: Column) -> Column:
    return digest_prefix_int(seeded_digest(seed, F.concat_ws(":", purpose, number.cast("string"))))


def _fraction(seed: int, purpose: str, number: Column) -> Column:
    """A number in [0, 1) for each purpose and request."""
    return F.shiftright(_draw(seed, F.lit(purpose), number), 8) / float(HASH_SPAN >> 8)
