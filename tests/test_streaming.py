"""Streaming jobs over a small landing area written by the test, stopped and
restarted from their checkpoints.  The alerts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from alertlake.operators import feed
from alertlake.sources.schemas import REQUESTS, RESPONSES
from alertlake.streaming import feed as sfeed
from alertlake.streaming import requests as sreq
from alertlake.streaming.common import latest_values

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
DRAIN = {"availableNow": True}


def _land(spark, landing, name, rows, schema):
    """Drop one Parquet folder into the landing area; the stream reads <landing>/*."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, name))


def _resp(cycle, tile, alerts, landed_hours=0):
    ts = T0 + dt.timedelta(hours=cycle)
    return (ts, tile, 200, json.dumps({"alerts": alerts}), ts + dt.timedelta(hours=landed_hours))


def _alert(uid, x=1.0):
    return {"uuid": uid, "type": "JAM", "location": {"x": x, "y": 1.0}}


def test_first_sighting_and_outcomes_survive_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    changes, ck2 = str(tmp_path / "changes"), str(tmp_path / "ck2")
    first_part = [_resp(0, 0, [_alert("a"), _alert("b", 500.0)]), _resp(0, 1, [_alert("a")])]
    _land(spark, landing, "p1", first_part, RESPONSES)
    src = f"{landing}/*"
    sfeed.first_sighting_stream(spark, src, out, ck, DRAIN, wait=True)
    sfeed.outcome_counts_stream(spark, src, changes, ck2, DRAIN, wait=True)
    later = [_resp(1, 0, [_alert("b"), _alert("a"), _alert(None)]), first_part[0]]
    _land(spark, landing, "p2", later, RESPONSES)
    sfeed.first_sighting_stream(spark, src, out, ck, DRAIN, wait=True)
    sfeed.outcome_counts_stream(spark, src, changes, ck2, DRAIN, wait=True)
    ids = sorted((r.id or "") for r in spark.read.parquet(out).collect())
    assert ids == ["", "a", "b"]
    counts = {(r.tile_order, r.outcome): r.responses for r in latest_values(
        spark, changes, "tile_order INT, outcome STRING, responses BIGINT",
        ["tile_order", "outcome"]).collect()}
    assert counts == {(0, "ok"): 2, (1, "ok"): 1}


def test_request_streams_count_each_request_once(spark, tmp_path):
    landing = str(tmp_path / "in")
    rows = [(i, 1, T0 + dt.timedelta(seconds=i), "w", f"k{i % 3}", i % 2 == 0, 1000)
            for i in range(1, 41)]
    _land(spark, landing, "p1", rows[:25], REQUESTS)
    src = f"{landing}/*"
    hits, ck = str(tmp_path / "hits"), str(tmp_path / "ck")
    freq, ck2 = str(tmp_path / "freq"), str(tmp_path / "ck2")
    sreq.hit_rate_stream(spark, src, hits, ck, DRAIN, wait=True)
    sreq.key_frequency_stream(spark, src, freq, ck2, DRAIN, wait=True)
    _land(spark, landing, "p2", rows[20:], REQUESTS)  # rows 21-25 arrive twice
    sreq.hit_rate_stream(spark, src, hits, ck, DRAIN, wait=True)
    sreq.key_frequency_stream(spark, src, freq, ck2, DRAIN, wait=True)
    total = latest_values(spark, hits, "workload STRING, total BIGINT, hits BIGINT, "
                                       "hit_pct DOUBLE", ["workload"]).first()
    assert (total.total, total.hits) == (40, 20)
    f = {r.item_key: (r.freq, r.last_access) for r in latest_values(
        spark, freq, "workload STRING, item_key STRING, freq BIGINT, last_access BIGINT",
        ["workload", "item_key"]).collect()}
    assert f == {"k0": (13, 39), "k1": (14, 40), "k2": (13, 38)}


def test_ingest_stream_appends_each_id_once(spark, tmp_path):
    from alertlake.sources.store import EventStore
    landing = str(tmp_path / "in")
    store = EventStore(spark, str(tmp_path / "store"))
    src = f"{landing}/*"
    _land(spark, landing, "p1", [_resp(0, 0, [_alert("a"), _alert("b")])], RESPONSES)
    sfeed.ingest_stream(spark, src, store, str(tmp_path / "out"), str(tmp_path / "ck"), DRAIN,
                        wait=True)
    _land(spark, landing, "p2", [_resp(1, 0, [_alert("b"), _alert("c")])], RESPONSES)
    sfeed.ingest_stream(spark, src, store, str(tmp_path / "out"), str(tmp_path / "ck"), DRAIN,
                        wait=True)
    assert sorted(r.id for r in store.read().collect()) == ["a", "b", "c"]
    assert feed.OK == "ok"
