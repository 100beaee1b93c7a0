"""Linking reports of one physical incident and labelling connected groups.

Two reports link when they share a type, lie within a distance and were
fetched within a time span of each other; groups are the connected
components of these links.

Candidate pairs come from an equi-join on space-time cells: points are placed
on the unit sphere (so cells keep their size at any latitude) in cubes whose
side is the chord of the distance limit, and in time buckets as wide as the
time limit.  Every linked pair then lies in the same or an adjacent cell, and
each point is matched against half of its 81 neighbouring cells only, so a
pair is produced once.  The components are labelled with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which need O(log^2 n) rounds of joins and
aggregations; lineage is cut with a reliable checkpoint every round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_vector
from alertlake.session import cut_lineage

# Neighbour offsets (dx, dy, dz, dt) that are lexicographically >= 0: together
# with the cell itself they reach every adjacent cell exactly once per pair.
HALF_NEIGHBOURS = [o for o in itertools.product((-1, 0, 1), repeat=4) if o >= (0, 0, 0, 0)]


def link_pairs(points: DataFrame, max_km: float, max_minutes: float,
               earth_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Edges (src, dst) between linked points.

    ``points`` has id (unique, non-null), kind, lon, lat and ts.  Each pair is
    tested by haversine distance and absolute time difference.
    """
    side = chord_for_km(max_km, earth_km) * (1.0 + 1e-9)
    span_us = int(max_minutes * 60 * 1_000_000)
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    cells = points.select(
        "id", "kind", "lon", "lat", F.unix_micros("ts").alias("t"),
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"),
        F.floor(z / side).alias("cz"), F.floor(F.unix_micros("ts") / span_us).alias("ct"))
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in HALF_NEIGHBOURS])
    probe = (cells.select("*", F.explode(offsets).alias("_o"))
             .select(F.col("id").alias("src"), "kind", F.col("lon").alias("lon1"),
                     F.col("lat").alias("lat1"), F.col("t").alias("t1"),
                     (F.col("cx") + F.col("_o")[0]).alias("cx"),
                     (F.col("cy") + F.col("_o")[1]).alias("cy"),
                     (F.col("cz") + F.col("_o")[2]).alias("cz"),
                     (F.col("ct") + F.col("_o")[3]).alias("ct"),
                     (F.col("_o") == F.array(*[F.lit(0)] * 4)).alias("_self")))
    build = cells.select(F.col("id").alias("dst"), "kind", F.col("lon").alias("lon2"),
                         F.col("lat").alias("lat2"), F.col("t").alias("t2"),
                         "cx", "cy", "cz", "ct")
    pairs = probe.join(build, ["kind", "cx", "cy", "cz", "ct"])
    d = haversine_km(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"), earth_km)
    keep = ((~F.col("_self") | (F.col("src") < F.col("dst")))
            & (F.col("src") != F.col("dst"))
            & (F.abs(F.col("t1") - F.col("t2")) <= span_us)
            & (d <= max_km))
    return pairs.where(keep).select("src", "dst")


def same_point_links(points: DataFrame, max_minutes: float) -> tuple[DataFrame, DataFrame]:
    """Links among reports at exactly one point, and the reports that stand for them.

    Reports of one kind, point and time bucket all link, so each is tied to the
    smallest id among them.  For links to others the earliest and the latest suffice:
    whatever is close enough in time to any of them is so to one of these two.
    """
    bucket = F.floor(F.unix_micros("ts") / int(max_minutes * 60 * 1_000_000))
    place = ["kind", "lon", "lat", "bucket"]
    row = F.struct("ts", "id")
    groups = (points.withColumn("bucket", bucket).groupBy(*place)
              .agg(F.min("id").alias("src"), F.min(row).alias("early"), F.max(row).alias("late")))
    ends = groups.select("kind", "lon", "lat", F.explode(F.array_distinct(
        F.array("early", "late"))).alias("end")).select("end.id", "kind", "lon", "lat", "end.ts")
    members = points.withColumn("bucket", bucket).join(groups.select(*place, "src"), place)
    return members.where("src != id").select("src", F.col("id").alias("dst")), ends


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
        .where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest of u's closed neighbourhood."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    m = m.withColumn("m", F.least(F.col("m"), F.col("u")))
    out = (e.where(F.col("v") > F.col("u")).join(m, "u")
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _undirected(out.select(F.col("u").alias("src"), F.col("v").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    m = m.withColumn("m", F.least(F.col("m"), F.col("u")))
    members = low.select("u", F.col("v").alias("w")).unionByName(
        m.select("u", F.col("u").alias("w")))
    out = members.join(m, "u").select(F.col("w").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _fingerprint(e: DataFrame) -> tuple:
    """Edge count and a 64-bit hash sum: equal fingerprints mean an unchanged
    edge set (up to a 2**-64 collision chance), checked in one aggregate."""
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def component_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(id, label): the smallest id of each node's connected component.

    Isolated nodes label themselves.  Every round is checkpointed once (its
    edges feed both the next round and the convergence test) and rounds
    repeat until a large-star / small-star round leaves the edges unchanged.
    """
    e = cut_lineage(_undirected(edges))
    seen = _fingerprint(e)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        mark = _fingerprint(nxt)
        e = nxt
        if mark == seen:
            break
        seen = mark
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = e.groupBy("u").agg(F.min("v").alias("m")) \
        .select(F.col("u").alias("id"), F.least(F.col("u"), F.col("m")).alias("label"))
    return (nodes.select("id").join(labels, "id", "left")
            .select("id", F.coalesce(F.col("label"), F.col("id")).alias("label")))


def duplicate_groups(incidents: DataFrame, max_km: float = 0.1,
                     max_minutes: float = 60.0) -> DataFrame:
    """(id, group_id, group_size) for every row with a non-null id."""
    pts = incidents.where(F.col("id").isNotNull()).select(
        "id", F.col("event_type").alias("kind"), "lon", "lat", F.col("fetched_at").alias("ts"))
    linkable = pts.where(F.col("kind").isNotNull() & F.col("lon").isNotNull()
                         & F.col("lat").isNotNull())
    same, ends = same_point_links(linkable, max_minutes)
    edges = same.unionByName(link_pairs(ends, max_km, max_minutes))
    labels = component_labels(pts, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("group_id"), "group_size"))
