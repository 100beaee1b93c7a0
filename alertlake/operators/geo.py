"""Spatial operators on the flat ``lon`` / ``lat`` columns of the store.

Filters are stated on the flat columns so Parquet can skip row groups and
files by their min/max statistics; the GeoJSON struct is never used for
filtering.
"""

from __future__ import annotations

from math import atan2, degrees, hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.geo import (EARTH_RADIUS_KM, grid_cell, haversine_km,
                                     in_rectangle, radius_box, unit_vector)


def check_rectangle(top: float, bottom: float, left: float, right: float) -> None:
    if left > right or bottom > top:
        raise ValueError(
            f"rectangle must have left <= right and bottom <= top "
            f"(got top={top}, bottom={bottom}, left={left}, right={right}); "
            "rectangles crossing the antimeridian are not supported")


def in_bbox(incidents: DataFrame, top: float, bottom: float, left: float,
            right: float) -> DataFrame:
    """Events inside a rectangle, edges included."""
    check_rectangle(top, bottom, left, right)
    return incidents.where(in_rectangle(F.col("lon"), F.col("lat"), F.lit(float(left)),
                                        F.lit(float(right)), F.lit(float(bottom)),
                                        F.lit(float(top))))


def near_point(incidents: DataFrame, lon: float, lat: float, radius_km: float,
               earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Events within ``radius_km`` of a point, with their distance.

    A bounding rectangle that contains the circle is applied first; it reaches
    the Parquet scan, and only the surviving rows pay for the exact distance.
    """
    w, e, s, n = radius_box(lon, lat, radius_km, earth_km)
    # A box over the antimeridian goes on at the other end of the longitudes.
    near = F.lit(False)
    for turn in (-360.0, 0.0, 360.0):
        if w + turn <= 180.0 and e + turn >= -180.0:
            near |= in_rectangle(F.col("lon"), F.col("lat"), F.lit(w + turn), F.lit(e + turn),
                                 F.lit(s), F.lit(n))
    boxed = incidents.where(near)
    d = haversine_km(F.lit(float(lon)), F.lit(float(lat)), F.col("lon"), F.col("lat"), earth_km)
    return boxed.withColumn("distance_km", d).where(F.col("distance_km") <= radius_km)


def assign_sector(incidents: DataFrame, sectors: DataFrame,
                  cell_deg: float = 0.1) -> DataFrame:
    """Add ``sector_tile`` and ``sector``: the lowest-order sector containing the
    point, or null.

    Each grid cell lists the sectors that overlap it, lowest order first; an event
    looks up its own cell and takes the first sector that contains its point.  Large
    sectors have a grid of larger cells, each eight times as wide as the next smaller, so
    that no sector overlaps more than 81 cells.
    """
    bounds = ["tile_order", "sector", "lon_left", "lon_right", "lat_bottom", "lat_top"]
    width = F.greatest(F.col("lon_right") - F.col("lon_left"), F.col("lat_top") - F.col("lat_bottom"))
    size = F.greatest(F.lit(0), F.floor(F.log(8.0, width / cell_deg))).cast("int")
    sized = sectors.select(*bounds, size.alias("_size"))
    # The whole globe is within the fifth size, so few grids are in use.
    sizes = sorted({0} | {r["_size"] for r in sized.select("_size").distinct().collect()})

    tagged, found = incidents, []
    for n in sizes:
        cell = cell_deg * 8 ** n

        def cells(low: str, high: str) -> Column:
            return F.sequence(grid_cell(F.col(low), cell), grid_cell(F.col(high), cell))

        by_cell = (sized.where(F.col("_size") == n)
                   .select(*bounds, F.explode(cells("lon_left", "lon_right")).alias("_cx"))
                   .select("_cx", *bounds, F.explode(cells("lat_bottom", "lat_top")).alias("_cy"))
                   .groupBy("_cx", "_cy")
                   .agg(F.array_sort(F.collect_list(F.struct(*bounds))).alias("_near")))
        first = F.get(F.filter("_near", lambda s: in_rectangle(
            F.col("lon"), F.col("lat"), s["lon_left"], s["lon_right"], s["lat_bottom"],
            s["lat_top"])), F.lit(0))
        tagged = (tagged.withColumn("_cx", grid_cell(F.col("lon"), cell))
                  .withColumn("_cy", grid_cell(F.col("lat"), cell))
                  .join(by_cell, ["_cx", "_cy"], "left").withColumn(f"_first_{n}", first)
                  .drop("_cx", "_cy", "_near"))
        found.append(f"_first_{n}")
    return (tagged.withColumn("_first", F.array_min(F.array(*found)))
            .withColumn("sector_tile", F.col("_first.tile_order"))
            .withColumn("sector", F.col("_first.sector"))
            .drop("_first", *found))


def sector_type_counts(tagged: DataFrame) -> DataFrame:
    return (tagged.groupBy("sector_tile", "sector", "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def grid_density(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Events per grid cell with the cell's most frequent non-null type.

    Counted per (cell, type) first, so the second aggregation sees one row per
    type present in a cell.
    """
    scale = float(cells_per_degree)
    per_type = (incidents
                .select(F.floor(F.col("lon") * scale).cast("bigint").alias("cell_x"),
                        F.floor(F.col("lat") * scale).cast("bigint").alias("cell_y"),
                        "event_type")
                .groupBy("cell_x", "cell_y", "event_type").agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.when(F.col("event_type").isNotNull(),
                        F.struct((-F.col("_n")).alias("neg"), F.col("event_type").alias("t"))))
    return (per_type.groupBy("cell_x", "cell_y")
            .agg(F.sum("_n").cast("bigint").alias("events"), best.alias("_best"))
            .select("cell_x", "cell_y", "events", F.col("_best.t").alias("top_type")))


def with_grid_cells(incidents: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    return (incidents.withColumn("cell_x", grid_cell(F.col("lon"), cell_deg))
            .withColumn("cell_y", grid_cell(F.col("lat"), cell_deg)))


def kmeans_hotspots(incidents: DataFrame, k: int = 5, seed: int = 42,
                    max_iter: int = 30) -> DataFrame:
    """Cluster event points into ``k`` centres with distributed k-means (k-means||).

    Points are placed on the globe in km, so a degree of longitude counts for as much
    as its length at that latitude.
    Returns one row per centre: cluster, centre lon/lat, events assigned,
    and mean and max distance (km) of its events to the centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = incidents.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    x, y, z = (EARTH_RADIUS_KM * c for c in unit_vector(F.col("lon"), F.col("lat")))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        pts.withColumns({"x": x, "y": y, "z": z}))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(feats)
    centres = incidents.sparkSession.createDataFrame(
        [(i, degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y))))
         for i, (x, y, z) in enumerate(model.clusterCenters())],
        "cluster INT, centre_lon DOUBLE, centre_lat DOUBLE")
    assigned = model.transform(feats).join(F.broadcast(centres), "cluster")
    d = haversine_km(F.col("lon"), F.col("lat"), F.col("centre_lon"), F.col("centre_lat"))
    return (assigned.groupBy("cluster", "centre_lon", "centre_lat")
            .agg(F.count(F.lit(1)).alias("events"), F.avg(d).alias("mean_km"),
                 F.max(d).alias("max_km"))
            .orderBy("cluster"))
