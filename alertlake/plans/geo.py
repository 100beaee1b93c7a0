"""Spatial jobs: area and distance queries, sector tagging, clustered layouts."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.geo import z_order
from alertlake.functions.time import utc_date
from alertlake.operators import geo
from alertlake.operators.graph import duplicate_groups
from alertlake.session import fresh_path
from alertlake.sources.schemas import INCIDENT_COLUMNS, INCIDENTS
from alertlake.sources.tables import Tables, stored_size

BYTES_PER_FILE = 256 << 20


def events_in_bbox(spark: SparkSession, root: str, top: float = -33.40, bottom: float = -33.50,
                   left: float = -70.70, right: float = -70.55) -> DataFrame:
    return (geo.in_bbox(Tables(spark, root).incidents, top, bottom, left, right)
            .select("id", "lon", "lat", "event_type"))


def events_near_point(spark: SparkSession, root: str, lon: float = -70.65, lat: float = -33.44,
                      radius_km: float = 1.5) -> DataFrame:
    return (geo.near_point(Tables(spark, root).incidents, lon, lat, radius_km)
            .select("id", "lon", "lat", "distance_km"))


def assign_sector(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (geo.assign_sector(t.incidents, t.sectors)
            .select("id", "lon", "lat", "sector_tile", "sector"))


def sector_type_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo.sector_type_counts(geo.assign_sector(t.incidents, t.sectors))


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    return geo.grid_density(Tables(spark, root).incidents)


def duplicate_report_groups(spark: SparkSession, root: str, max_km: float = 0.1,
                            max_minutes: float = 60.0) -> DataFrame:
    return duplicate_groups(Tables(spark, root).incidents, max_km, max_minutes)


def location_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return geo.kmeans_hotspots(Tables(spark, root).incidents, k=k, seed=seed)


def write_geo_clustered(spark: SparkSession, root: str, cell_deg: float = 0.1,
                        bytes_per_file: int = BYTES_PER_FILE) -> DataFrame:
    """Rewrite the store to a new path laid out by location, with each event's grid cell.

    Range partitioning along a space-filling curve gives each file a compact area, smaller
    where events crowd, and sorting inside files tightens the lon/lat statistics Parquet
    uses to skip row groups for rectangle and distance queries.
    """
    src = Tables(spark, root).incidents
    rows, _, size = stored_size(src)
    files = max(1, ceil(size / bytes_per_file))
    laid_out = (geo.with_grid_cells(src, cell_deg)
                .withColumn("_place", z_order(F.col("lon"), F.col("lat")))
                .repartitionByRange(files, "_place", "lon", "lat")
                .sortWithinPartitions("_place", "lon", "lat").drop("_place"))
    path = fresh_path(spark, "geo-clustered")
    laid_out.write.parquet(path)
    out = spark.read.schema(INCIDENTS + ", cell_x BIGINT, cell_y BIGINT").parquet(path)
    written = out.count()
    if written != rows:
        raise RuntimeError(f"{path}: wrote {written} rows, source has {rows}")
    return out


PUBLISHED = INCIDENTS + ", sector STRING, day DATE, sector_tile INT"


def publish_partitioned(tagged: DataFrame, path: str) -> DataFrame:
    """Write events partitioned by (day, sector_tile); only the partitions
    present in ``tagged`` are replaced.  A null sector gets its own partition.
    Spark splits the rows of a crowded one over several tasks.
    """
    (tagged.hint("rebalance", "day", "sector_tile")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "sector_tile").parquet(path))
    return tagged.sparkSession.read.schema(PUBLISHED).parquet(path)


def publish_events_partitioned(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tagged = (geo.assign_sector(t.incidents, t.sectors)
              .withColumn("day", utc_date(F.col("fetched_at"))))
    out = publish_partitioned(tagged, fresh_path(spark, "published-events"))
    return out.select(*INCIDENT_COLUMNS, "day", "sector_tile", "sector")
