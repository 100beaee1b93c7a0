"""Reports and backfills against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from alertlake.operators import events as event_operators
from alertlake.plans import cache, events, feed, requests, streams
from alertlake.sources.schemas import INCIDENTS
from alertlake.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.test_situation import by_text, valid_rows

ROOTS = ["sf0.001", "odd"]


def distinct_requests(spark, root: str) -> list:
    return list({r.request_id: r for r in Tables(spark, root).requests.collect()}.values())


@pytest.mark.parametrize("root", ROOTS)
def test_workload_report(spark, root):
    root = data_dir(root)
    asked, usage = distinct_requests(spark, root), cache.store_usage(spark, root).collect()
    want = []
    for u in usage:
        own = [r for r in asked if r.workload == u.workload]
        hits = sum(bool(r.hit) for r in own)
        period = {r.request_id: r.ts.replace(second=r.ts.second // 30 * 30, microsecond=0) for r in own}
        pauses = [r.interval_ms for r in own if period[r.request_id] == max(period.values())]
        known = [p for p in pauses if p is not None]
        newest = sorted((r.request_id, r.item_key) for r in own if r.item_key is not None)[-12:]
        want.append((u.workload, len(own), hits, 100 * hits / len(own) if own else None,
                     sum(known) / len(known) / 1000 if known else 0.0 if own else None,
                     u.used_bytes / 1024, u.max_bytes / 1024, u.policy, u["items"], len({k for _, k in newest})))
    got = cache.workload_report(spark, root).collect()
    assert len(got) == len(want)
    for a, b in zip(by_text(got), by_text(want)):
        assert a == pytest.approx(b, nan_ok=True) if None not in b else a == b


@pytest.mark.parametrize("root", ROOTS)
def test_missed_events_are_filled_in(spark, root):
    root = data_dir(root)
    held = {(r.workload, r.item_key) for r in cache.cache_store_contents(spark, root).collect()}
    docs = {r.id: json.loads(r.doc) for r in event_operators.event_doc(Tables(spark, root).incidents).collect()}
    first: dict = {}
    for r in distinct_requests(spark, root):
        key = r.workload, r.item_key
        if r.item_key is not None and key not in held and r.item_key in docs:
            first[key] = min(first.get(key, r.request_id), r.request_id)
    got = cache.fill_misses(spark, root).collect()
    assert first and {(r.workload, r.item_key): r.first_seq for r in got} == first and len(got) == len(first)
    for r in got:
        assert json.loads(r.value) == docs[r.item_key] and r.last_seq == r.first_seq
        assert r.size_bytes == len(r.item_key.encode()) + len(r.value.encode())


def stored(spark, payloads: list[str]):
    now = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [(str(i), "JAM", None, None, None, ("Point", [1.0, 2.0]), now, p, 1.0, 2.0, now, 0, i)
         for i, p in enumerate(payloads)], INCIDENTS)


def test_only_whole_payloads_are_in_the_inventory(spark):
    """The payloads are made up; some go on after their first value or repeat a name."""
    rows = stored(spark, ['{"a":1,"b":null}', '{"a":1} x', '{"a":1}{"c":2}', "[1]", "7", '{"a":1,"a":2}', ""])
    assert by_text(event_operators.raw_field_inventory(rows).collect()) == [("a", 2, 0), ("b", 1, 1)]


def test_exported_payload_does_not_depend_on_session_settings(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    doc = event_operators.event_doc(stored(spark, ['{"a":1,"a":2}'])).first().doc
    assert json.loads(doc)["raw_data"] == {"a": 2}


@pytest.mark.parametrize("root", ROOTS)
def test_raw_field_inventory(spark, root):
    rows, nulls = Counter(), Counter()
    for r in Tables(spark, data_dir(root)).incidents.collect():
        try:
            payload = json.loads(r.raw_data)
        except ValueError:
            continue
        for name, value in payload.items() if isinstance(payload, dict) else ():
            rows[name] += 1
            nulls[name] += value is None
    got = events.raw_field_inventory(spark, data_dir(root)).collect()
    assert by_text(got) == by_text((n, c, nulls[n]) for n, c in rows.items())


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_edge_double_reports(spark, root):
    root = data_dir(root)
    seen = defaultdict(list)
    for r in valid_rows(spark, root):
        seen[r.fetched_at, r.id].append((r.tile_order, r.pos, r.lon, r.lat))
    want = [(*key, len({s[0] for s in own}), min(own)[0], max(own)[0], *min(own)[2:])
            for key, own in seen.items() if len({s[0] for s in own}) > 1]
    assert want and by_text(feed.edge_double_reports(spark, root).collect()) == by_text(want)


@pytest.mark.parametrize("root", ROOTS)
def test_daily_type_trend(spark, root):
    root = data_dir(root)
    rows = [*Tables(spark, root).incidents.collect(), *feed.feed_ingest_batch(spark, root).collect()]
    daily = Counter((r.fetched_at.date(), r.event_type) for r in rows)
    want = [(day, kind, n, sum(m for (d, k), m in daily.items() if k == kind and d <= day))
            for (day, kind), n in daily.items()]
    assert by_text(events.daily_type_trend(spark, root).collect()) == by_text(want)


def test_streamed_interval_report_equals_the_batch_report(spark):
    """All periods but those after the watermark, which are still open."""
    root = data_dir("sf0.01")
    got = streams.stream_interval_report(spark, root)
    last = max(r.ts for r in distinct_requests(spark, root)) - dt.timedelta(hours=3)
    batch = requests.mean_interval(spark, root)
    closed = batch.where(batch.window_start + dt.timedelta(seconds=30) <= last)
    assert got.count() and set(got.columns) <= {*batch.columns, "window_end"}
    assert_same_rows(spark_rows(got.select(*batch.columns)), spark_rows(closed))
