"""Jobs whose results SQL cannot state directly: graph groups, estimates,
written layouts and documents, checked by brute force or by round trip."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from alertlake.operators import geo as geo_operators
from alertlake.plans import events, feed, geo
from alertlake.plans import requests as rq
from tests.conftest import data_dir, duck


def _haversine(lon1, lat1, lon2, lat2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_groups_match_union_find(spark, folder):
    root = data_dir(folder)
    inc = pd.read_parquet(f"{root}/incidents.parquet")
    inc = inc[inc["id"].notna()].reset_index(drop=True)
    ids = list(inc["id"])
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    t = [pd.Timestamp(x).value for x in inc["fetched_at"]]  # nanoseconds
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            a, b = inc.iloc[i], inc.iloc[j]
            if a.event_type is None or a.event_type != b.event_type:
                continue
            if abs(t[i] - t[j]) > 60 * 60 * 10**9:
                continue
            if _haversine(a.lon, a.lat, b.lon, b.lat) <= 0.1:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[ri] = rj
    comps = {}
    for i in range(len(ids)):
        comps.setdefault(find(i), []).append(ids[i])
    want = {}
    for members in comps.values():
        for m in members:
            want[m] = (min(members), len(members))
    got = {r.id: (r.group_id, r.group_size) for r in geo.duplicate_report_groups(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_stated_error(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    exact = dict(con.execute("SELECT workload, count(DISTINCT item_key) FROM requests "
                             "WHERE item_key IS NOT NULL GROUP BY 1").fetchall())
    for r in rq.approx_distinct_keys(spark, root).collect():
        assert abs(r.distinct_keys - exact[r.workload]) <= 0.02 * exact[r.workload]
    vals = {w: sorted(v for v in g["interval_ms"].dropna())
            for w, g in con.execute("SELECT DISTINCT * FROM requests").df().groupby("workload")}
    for r in rq.approx_interval_quantiles(spark, root).collect():
        v = vals[r.workload]
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < got for x in v) <= (q + 0.01) * n
            assert sum(x <= got for x in v) >= (q - 0.01) * n
    counts = con.execute("SELECT workload, item_key, count(*) c FROM (SELECT DISTINCT * FROM "
                         "requests) WHERE item_key IS NOT NULL GROUP BY ALL").df()
    got = {(r.workload, r.item_key): r.est_requests for r in rq.approx_heavy_keys(spark, root).collect()}
    for w, g in counts.groupby("workload"):
        n = g["c"].sum()
        for k, c in zip(g["item_key"], g["c"]):
            if c >= 0.01 * n:
                assert abs(got[(w, k)] - c) <= 0.001 * n
            if c < 0.009 * n:
                assert (w, k) not in got


def test_daily_distinct_alerts_within_error(spark):
    root = data_dir("sf0.01")
    sights = feed.alert_sightings(spark, root)
    from pyspark.sql import functions as F
    valid = (sights.join(feed.rejected_alerts(spark, root).select("fetched_at", "tile_order", "pos"),
                         ["fetched_at", "tile_order", "pos"], "left_anti")
             .where(F.col("id").isNotNull())
             .groupBy(F.to_date("fetched_at").alias("day")).agg(F.count_distinct("id").alias("n")))
    exact = {r.day: r.n for r in valid.collect()}
    got = {r.day: r.alerts for r in feed.approx_distinct_alerts_daily(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def _same_multiset(a, b, cols):
    def key(df):
        return sorted(json.dumps([str(x) for x in r], ensure_ascii=False)
                      for r in df.select(*cols).collect())
    return key(a) == key(b)


def test_rewrites_keep_every_row(spark):
    from alertlake.sources.schemas import INCIDENT_COLUMNS
    from alertlake.sources.tables import Tables
    root = data_dir("odd")
    src = Tables(spark, root).incidents
    compacted = events.compact_event_store(spark, root)
    assert _same_multiset(compacted, src, INCIDENT_COLUMNS)
    clustered = geo.write_geo_clustered(spark, root)
    assert _same_multiset(clustered, src, INCIDENT_COLUMNS)
    assert all(r.cell_x == math.floor(r.lon / 0.1) for r in clustered.collect())
    published = geo.publish_events_partitioned(spark, root)
    assert _same_multiset(published, src, INCIDENT_COLUMNS)
    tagged = {r.id: r.sector_tile for r in geo.assign_sector(spark, root).collect()}
    assert {r.id: r.sector_tile for r in published.collect()} == tagged


def test_rewrites_size_files_by_bytes(spark, tmp_path):
    """2,000 made-up events in one grid cell, stored in eight files."""
    from pyspark.sql import functions as F

    from alertlake.sources.schemas import INCIDENTS
    from alertlake.sources.tables import Tables, stored_size
    number = F.col("id")
    values = {"id": number.cast("string"), "raw_data": F.sha2(number.cast("string"), 512),
              "lon": -70.65 + number / 1e6, "lat": F.lit(-33.45), "pos": number.cast("int")}
    empty = spark.createDataFrame([], INCIDENTS)
    spark.range(0, 2000, 1, 8).select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema
    ]).write.parquet(f"{tmp_path}/incidents.parquet")
    stored = Tables(spark, str(tmp_path)).incidents
    rows, files, size = stored_size(stored)
    assert (rows, files) == (2000, 8)
    clustered = geo.write_geo_clustered(spark, str(tmp_path), bytes_per_file=size // 5)
    assert stored_size(clustered)[:2] == (2000, 6)
    assert stored_size(events.compact(stored, f"{tmp_path}/large"))[:2] == (2000, 1)
    assert stored_size(events.compact(stored, f"{tmp_path}/small", bytes_per_file=1))[1] <= 8
    assert stored_size(events.compact(stored.where("id < 0"), f"{tmp_path}/none"))[0] == 0


def test_export_documents(spark):
    root = data_dir("odd")
    inc = pd.read_parquet(f"{root}/incidents.parquet")
    docs = events.export_events_json(spark, root).collect()
    assert len(docs) == len(inc)
    by_id = {r.id: r for r in inc.itertuples()}
    for d in docs:
        doc = json.loads(d.doc)
        assert set(doc) == {"id", "event_type", "subtype", "street", "city", "location",
                            "timestamp", "raw_data"}
        src = by_id[d.id]
        assert doc["raw_data"] == json.loads(src.raw_data)
        ts = src.timestamp.tz_convert("UTC")
        assert doc["timestamp"] == ts.strftime("%a, %d %b %Y %H:%M:%S GMT")
        assert doc["street"] == src.street


def test_hit_model_beats_majority_on_held_out_rows(spark):
    metrics = dict((r.metric, r.value) for r in rq.hit_prediction_model(spark, data_dir("sf0.01")).collect())
    assert metrics["test_rows"] > 0 and metrics["test_auc"] > 0.5


def test_location_clusters_cover_all_events(spark):
    root = data_dir("sf0.01")
    rows = geo.location_clusters(spark, root).collect()
    assert len(rows) == 5
    assert sum(r.events for r in rows) == pd.read_parquet(f"{root}/incidents.parquet").shape[0]


def test_clusters_measure_longitude_by_its_length(spark):
    """Made-up points near 80 degrees north: 1 degree of latitude parts them, not 3 of longitude."""
    points = [(lon, lat) for lat in (80.0, 81.0) for lon in (178.5, 179.5, -179.5, -178.5)] * 5
    found = geo_operators.kmeans_hotspots(spark.createDataFrame(points, "lon double, lat double"), k=2)
    assert sorted(round(r.centre_lat) for r in found.collect()) == [80, 81]
    assert all(abs(abs(r.centre_lon) - 180) < 1e-6 and r.max_km < 40 for r in found.collect())
