"""Hand-built inputs for the behaviours the jobs promise.  All rows here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from alertlake.functions.geo import z_order
from alertlake.operators import cache, events, feed, geo
from alertlake.operators import requests as rq
from alertlake.sources.schemas import BUDGETS, INCIDENTS, REQUESTS, RESPONSES, SECTORS, WRITES

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def responses(spark, bodies):
    rows = [(T0, i, status, body, T0) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def test_outcome_of_every_kind_of_answer(spark):
    bodies = [(200, '{"alerts": []}'), (200, '{"alerts": null}'), (200, '{"jams": []}'),
              (200, "<html>"), (503, '{"alerts": [{}]}'), (None, None), (200, None),
              (200, '{"alerts": {"a": 1}}'), (200, "[1, 2]"), (204, '{"alerts": [7]}')]
    got = {r.tile_order: (r.outcome, r.alerts)
           for r in feed.response_outcomes(responses(spark, bodies)).collect()}
    assert got == {0: ("empty", 0), 1: ("empty", 0), 2: ("empty", 0), 3: ("malformed", 0),
                   4: ("http_error", 0), 5: ("http_error", 0), 6: ("malformed", 0),
                   7: ("malformed", 0), 8: ("malformed", 0), 9: ("ok", 1)}


def test_sighting_normalization_and_reasons(spark):
    alerts = [
        {"uuid": "a", "type": "JAM", "location": {"x": -70.7, "y": -33.4}, "extra": 1},
        {"uuid": "b", "location": {"x": "-70.7", "y": -33.4}},
        {"uuid": "c", "location": {"x": -70.7, "y": True}},
        {"uuid": "d"},
        {"uuid": "e", "location": None},
        7,
        {"uuid": "f", "location": {"x": 200, "y": 0}},
        {"uuid": 5, "street": "Calle Ñ", "location": {"x": 1, "y": 2}},
    ]
    body = json.dumps({"alerts": alerts})
    rows = {r.pos: r for r in feed.sightings(responses(spark, [(200, body)])).collect()}
    assert (rows[0].lon, rows[0].lat, rows[0].street, rows[0].reason) == (-70.7, -33.4, None, None)
    assert json.loads(rows[0].raw_data) == alerts[0]
    assert [rows[i].reason for i in range(1, 7)] == [
        "not_number", "not_number", "missing", "missing", "missing", "out_of_range"]
    assert rows[5].id is None and json.loads(rows[5].raw_data) == 7
    assert rows[7].id is None and rows[7].street == "Calle Ñ" and rows[7].reason is None


def test_escaped_and_raw_text_read_the_same(spark):
    raw = '{"alerts": [{"uuid": "x", "street": "Ñuñoa", "location": {"x": 1, "y": 1}}]}'
    escaped = '{"alerts": [{"uuid": "x", "street": "\\u00d1u\\u00f1oa", "location": {"x": 1, "y": 1}}]}'
    got = [r.street for r in feed.sightings(responses(spark, [(200, raw), (200, escaped)])).collect()]
    assert got == ["Ñuñoa", "Ñuñoa"]


def test_first_valid_sighting_wins(spark):
    cycle = [
        {"uuid": "j", "type": "JAM", "location": {"x": 1, "y": 1}},
        {"uuid": "k", "type": "HAZARD", "location": {"x": 200, "y": 1}},
        {"type": "POLICE", "location": {"x": 1, "y": 1}},
    ]
    later = [
        {"uuid": "j", "type": "ACCIDENT", "location": {"x": 1, "y": 1}},
        {"uuid": "k", "type": "HAZARD", "location": {"x": 2, "y": 2}},
        {"type": "JAM", "location": {"x": 1, "y": 1}},
    ]
    df = responses(spark, [(200, json.dumps({"alerts": cycle})), (200, json.dumps({"alerts": later}))])
    first = {r.id: (r.event_type, r.tile_order) for r in
             feed.first_sighting(feed.valid_sightings(feed.sightings(df))).collect()}
    assert first == {"j": ("JAM", 0), "k": ("HAZARD", 1), None: ("POLICE", 0)}


def test_stored_null_id_blocks_a_new_null_id(spark):
    df = responses(spark, [(200, json.dumps({"alerts": [{"type": "JAM", "location": {"x": 1, "y": 1}},
                                                       {"uuid": "n", "location": {"x": 1, "y": 1}}]}))])
    first = feed.first_sighting(feed.valid_sightings(feed.sightings(df)))
    stored = spark.createDataFrame([(None,)], "id STRING")
    assert [r.id for r in feed.new_events(first, stored).collect()] == ["n"]


def test_sector_of_edges_and_corners(spark):
    sectors = spark.createDataFrame([
        (0, "Centro", -33.35, -33.45, -70.9, -70.6), (1, "Este", -33.35, -33.45, -70.6, -70.3),
        (2, "Sur", -33.45, -33.55, -70.9, -70.6), (3, "Sureste", -33.45, -33.55, -70.6, -70.3),
        (4, "Oeste", -33.35, -33.45, -71.2, -70.9), (5, "Suroeste", -33.45, -33.63, -71.2, -70.9),
    ], SECTORS)
    pts = spark.createDataFrame([("a", -70.6, -33.45), ("b", -71.0, -33.6), ("c", -70.7, -33.6)],
                                "id STRING, lon DOUBLE, lat DOUBLE")
    got = {r.id: r.sector for r in geo.assign_sector(pts, sectors).collect()}
    assert got == {"a": "Centro", "b": "Suroeste", "c": None}


def test_rectangle_is_checked(spark):
    pts = spark.createDataFrame([("a", 1.0, 1.0)], "id STRING, lon DOUBLE, lat DOUBLE")
    with pytest.raises(ValueError):
        geo.in_bbox(pts, top=0.0, bottom=1.0, left=0.0, right=1.0)
    assert geo.in_bbox(pts, top=1.0, bottom=0.0, left=0.0, right=1.0).count() == 1


def _incidents(spark, rows):
    full = [(i, t, None, None, None, {"type": "Point", "coordinates": [1.0, 1.0]}, T0, "{}",
             1.0, 1.0, T0, 0, p) for p, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, INCIDENTS)


def test_by_type_is_exact_and_capped(spark):
    inc = _incidents(spark, [(f"j{i}", "JAM") for i in range(12)] + [("x", "ACCIDENT ")])
    assert events.by_type(inc, "JAM").count() == 10
    assert events.by_type(inc, "jam").count() == 0
    assert events.by_type(inc, "ACCIDENT").count() == 0
    assert [r["rank"] for r in events.by_type(inc, "JAM").collect()] == list(range(1, 11))


def test_empty_store(spark):
    empty = spark.createDataFrame([], INCIDENTS)
    assert events.count_events(empty).first()["events"] == 0
    assert events.random_events(empty).count() == 0
    assert events.sample_with_replacement(empty, 5).count() == 0


def _requests(spark, hits, pauses=None):
    pauses = pauses or [None] * len(hits)
    rows = [(i + 1, 1, T0 + dt.timedelta(seconds=i), "w", None if h is None else f"k{i}", h, p)
            for i, (h, p) in enumerate(zip(hits, pauses))]
    return spark.createDataFrame(rows, REQUESTS)


def test_hit_rate_counts_failed_requests(spark):
    r = rq.hit_rate(_requests(spark, [True, False, False, None])).first()
    assert (r.total, r.hits, r.hit_pct) == (4, 1, 25.0)


def test_period_with_only_failed_pauses_means_zero(spark):
    r = rq.mean_interval(_requests(spark, [None, None])).first()
    assert r.mean_interval_s == 0.0


BUDGET_100 = [("w", "FIFO", 100, 100)]


def _entries(spark, rows):
    return spark.createDataFrame(
        [("w", k, "v", size, seq, seq) for seq, (k, size) in enumerate(rows, 1)],
        "workload STRING, item_key STRING, value STRING, size_bytes BIGINT, "
        "first_seq BIGINT, last_seq BIGINT")


def _retained(spark, rows, budgets, freq=None):
    freq = freq or spark.createDataFrame([], "workload STRING, item_key STRING, freq BIGINT, "
                                             "last_access BIGINT")
    out = cache.retain(_entries(spark, rows), freq, spark.createDataFrame(budgets, BUDGETS),
                       num_ranges=3)
    return sorted(r.item_key for r in out.collect() if r.retained)


def test_fifo_exact_fit_is_kept(spark):
    assert _retained(spark, [("a", 40), ("b", 40), ("c", 20)], BUDGET_100) == ["a", "b", "c"]


def test_fifo_stops_at_first_entry_that_does_not_fit(spark):
    assert _retained(spark, [("a", 10), ("b", 70), ("c", 40)], BUDGET_100) == ["c"]


def test_lfu_keeps_most_used_within_usable_budget(spark):
    freq = spark.createDataFrame([("w", "a", 2, 2), ("w", "b", 1, 3), ("w", "c", 1, 4)],
                                 "workload STRING, item_key STRING, freq BIGINT, last_access BIGINT")
    got = _retained(spark, [("a", 40), ("b", 40), ("c", 40)], [("w", "LFU", 100, 90)], freq)
    assert got == ["a", "c"]


def test_upsert_keeps_first_position_and_last_value(spark):
    writes = spark.createDataFrame([(1, "w", "a", "1", 10), (2, "w", "b", "2", 10),
                                    (3, "w", "a", "3", 10), (3, "w", "a", "3", 10)], WRITES)
    budgets = spark.createDataFrame(BUDGET_100, BUDGETS)
    got = {r.item_key: (r.value, r.first_seq, r.last_seq, r.puts)
           for r in cache.upsert_latest(writes, budgets).collect()}
    assert got == {"a": ("3", 1, 3, 2), "b": ("2", 2, 2, 1)}


def test_item_over_usable_budget_is_oversize(spark):
    writes = spark.createDataFrame([(1, "w", "a", "x", 95), (2, "w", "b", "y", 90),
                                    (3, "w", "c", "zz", None)], WRITES)
    budgets = spark.createDataFrame([("w", "LFU", 100, 90)], BUDGETS)
    over = cache.reject_oversize(writes, budgets).collect()
    assert [(r.seq, r.usable_bytes) for r in over] == [(1, 90)]
    sizes = {r.item_key: r.size_bytes for r in cache.upsert_latest(writes, budgets).collect()}
    assert sizes == {"b": 90, "c": 3}


def test_running_total_matches_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from alertlake.operators.ordering import running_total
    df = spark.range(0, 250_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"),
                                        ((F.col("id") * 7) % 11).alias("v"),
                                        F.col("id").cast("string").alias("payload"))
    got = running_total(df, ["g"], [F.col("o").desc()], F.col("v"), "cum", num_ranges=7)
    w = Window.partitionBy("g").orderBy(F.col("o").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert got.exceptAll(want).isEmpty() and want.count() == got.count()


def test_stack_distances(spark):
    rows = [(i, 1, "w", k, None, None, None) for i, k in enumerate("abcab a", 1) if k != " "]
    reqs = spark.createDataFrame([(r[0], 1, T0, "w", r[3], True, 1000) for r in rows], REQUESTS)
    got = {r.request_id: (r.prev_request_id, r.reuse_distance)
           for r in rq.reuse_distance(reqs).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (1, 2), 5: (2, 2),
                   7: (4, 1)}


def test_duplicate_groups_chain_within_distance_and_time(spark):
    from alertlake.operators.graph import duplicate_groups
    rows = [("a", "JAM", -70.6000, -33.4, T0),
            ("b", "JAM", -70.6009, -33.4, T0 + dt.timedelta(minutes=50)),   # ~84 m from a
            ("c", "JAM", -70.6018, -33.4, T0 + dt.timedelta(minutes=100)),  # chains via b
            ("d", "JAM", -70.6000, -33.4, T0 + dt.timedelta(minutes=170)),  # too late for all
            ("e", "HAZARD", -70.6000, -33.4, T0),                            # other type
            ("f", None, -70.6000, -33.4, T0)]                                # no type: alone
    full = [(i, t, None, None, None, {"type": "Point", "coordinates": [x, y]}, ts, "{}",
             x, y, ts, 0, p) for p, (i, t, x, y, ts) in enumerate(rows)]
    got = {r.id: (r.group_id, r.group_size)
           for r in duplicate_groups(spark.createDataFrame(full, INCIDENTS)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 1), "f": ("f", 1)}


def test_many_reports_at_one_point_give_few_links(spark):
    """20,000 reports at one point within an hour, next to a few others."""
    from pyspark.sql import functions as F

    from alertlake.operators.graph import duplicate_groups, link_pairs, same_point_links
    crowd = spark.range(20_000).select(
        F.format_string("%05d", "id").alias("id"), F.lit("JAM").alias("kind"), F.lit(-70.6).alias("lon"),
        F.lit(-33.4).alias("lat"), F.timestamp_seconds(F.lit(1_772_445_600) + F.col("id") % 3600).alias("ts"))
    near = crowd.limit(50).select(F.concat(F.lit("n"), "id").alias("id"), "kind",
                                  (F.col("lon") + 0.0001).alias("lon"), "lat", "ts")
    same, ends = same_point_links(crowd.unionByName(near), 60.0)
    assert same.count() + link_pairs(ends, 0.1, 60.0).count() < 1.1 * 20_050
    events = crowd.unionByName(near).withColumnsRenamed({"kind": "event_type", "ts": "fetched_at"})
    assert {tuple(r)[1:] for r in duplicate_groups(events).collect()} == {("00000", 20_050)}


def test_curve_takes_the_bits_of_both_coordinates_in_turn(spark):
    points = [(-180.0, -90.0), (180.0, 90.0), (-70.65, -33.44), (12.5, 41.9), (0.0, 0.0)]
    found = spark.createDataFrame(points, "lon double, lat double").select(z_order(F.col("lon"), F.col("lat")))

    def bits(share: float) -> str:
        return f"{min(int(share * 2**24), 2**24 - 1):024b}"

    want = [int("".join(x + y for x, y in zip(bits((lon + 180) / 360), bits((lat + 90) / 180))), 2)
            for lon, lat in points]
    assert [r[0] for r in found.collect()] == want
