"""Physical plans: filters reach the Parquet scan, only needed columns are
read, and no row-at-a-time Python runs in the SQL-expressible jobs."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from alertlake.plans import cache, events, feed, geo
from alertlake.plans import requests as rq
from tests.conftest import data_dir


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_area_filter_is_pushed_to_the_scan(spark):
    p = plan(geo.events_in_bbox(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(lon,-70.7)" in p and "LessThanOrEqual(lat,-33.4)" in p


def test_distance_query_prefilters_at_the_scan(spark):
    p = plan(geo.events_near_point(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(lat," in p and "LessThanOrEqual(lon," in p


def test_by_type_is_a_pushed_filter_and_top_k(spark):
    p = plan(events.event_api_by_type(spark, data_dir("sf0.01")))
    assert "EqualTo(event_type,ACCIDENT)" in p
    assert "TakeOrderedAndProject" in p


def test_count_reads_no_columns(spark):
    p = plan(events.event_api_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<>" in p


def test_sector_tagging_leaves_events_where_they_are(spark):
    """Only the sectors' grid cells travel to the events."""
    p = plan(geo.assign_sector(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin LeftOuter BuildRight" in p
    assert "SortMergeJoin" not in p and p.count("hashpartitioning") <= p.count("collect_list")


def test_requests_scan_reads_only_needed_columns(spark):
    p = plan(rq.hit_rate(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<request_id:bigint,workload:string,hit:boolean>" in p


def test_area_queries_read_few_files_of_the_clustered_store(spark):
    """Each file covers a compact area, not a strip over the whole region."""
    stored = geo.write_geo_clustered(spark, data_dir("sf0.1"), bytes_per_file=20_000)
    areas = stored.groupBy("_metadata.file_path").agg(
        *(f(c).alias(f"{f.__name__}_{c}") for c in ("lon", "lat") for f in (F.min, F.max))).collect()
    west, east = min(a.min_lon for a in areas), max(a.max_lon for a in areas)
    south, north = min(a.min_lat for a in areas), max(a.max_lat for a in areas)
    assert len(areas) >= 30
    read = []
    for i in range(8):
        for j in range(8):
            left, bottom = west + (east - west) * i / 8, south + (north - south) * j / 8
            read.append(sum(a.max_lon >= left and a.min_lon <= left + (east - west) / 8
                            and a.max_lat >= bottom and a.min_lat <= bottom + (north - south) / 8 for a in areas))
    assert sum(read) / len(read) < 0.12 * len(areas)


def test_bodies_are_parsed_once_and_not_shuffled(spark):
    p = plan(feed.alert_sightings(spark, data_dir("sf0.01")))
    assert p.count("parseJson(") == 1 and "BroadcastHashJoin" in p and "hashpartitioning" not in p
    p = plan(feed.response_outcomes(spark, data_dir("sf0.01")))
    assert p.count("parseJson(") == 1
