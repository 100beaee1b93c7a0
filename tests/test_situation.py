"""The traffic situation jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import groupby

import pytest

from alertlake.operators import situation
from alertlake.operators.events import with_raw_fields
from alertlake.plans import feed
from alertlake.plans import situation as jobs
from alertlake.sources.tables import Tables
from tests.conftest import data_dir

ROOTS = ["sf0.001", "odd"]
FAILED = ("http_error", "malformed")


def by_text(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def expected_spans(polls: list[tuple]) -> list[tuple]:
    """``polls``: sector, time and whether the poll failed, each once."""
    out = []
    for tile, own in groupby(sorted(polls), key=lambda p: p[0]):
        runs = [(failed, [p[1] for p in run]) for failed, run in groupby(own, key=lambda p: p[2])]
        for (failed, times), after in zip(runs, [*runs[1:], (False, [None])]):
            if failed:
                out.append((tile, times[0], times[-1], after[1][0], len(times)))
    return out


@pytest.mark.parametrize("root", ROOTS)
def test_outage_spans(spark, root):
    polls = Tables(spark, data_dir(root)).polls
    outcomes = situation.feed.response_outcomes(polls).collect()
    want = expected_spans([(r.tile_order, r.fetched_at, r.outcome in FAILED) for r in outcomes])
    assert by_text(jobs.sector_outage_spans(spark, data_dir(root)).collect()) == by_text(want)


def test_outages_over_several_days(spark):
    start = dt.datetime(2026, 1, 1, 22)
    failed = [0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 1, 0, 1, 1]
    rows = [(7, start + dt.timedelta(hours=6 * i), "malformed" if f else "empty") for i, f in enumerate(failed)]
    found = situation.outage_spans(spark.createDataFrame(rows, "tile_order int, fetched_at timestamp, outcome string"))
    assert by_text(found.collect()) == by_text(expected_spans([(t, at, o in FAILED) for t, at, o in rows]))


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_repeated_locations(spark, root):
    root = data_dir(root)
    events = [*Tables(spark, root).incidents.collect(), *feed.feed_ingest_batch(spark, root).collect()]
    days = defaultdict(list)
    for e in events:
        if e.event_type is not None:
            cell = math.floor(e.lon * 1000), math.floor(e.lat * 1000), e.event_type
            days[cell].append(e.fetched_at.astimezone(dt.timezone.utc).date())
    want = [(*cell, len(set(d)), len(d), min(d), max(d)) for cell, d in days.items() if len(set(d)) > 1]
    assert want and by_text(jobs.repeated_location_alerts(spark, root).collect()) == by_text(want)


def valid_rows(spark, root: str) -> list:
    refused = {(r.fetched_at, r.tile_order, r.pos) for r in feed.rejected_alerts(spark, root).collect()}
    return [r for r in feed.alert_sightings(spark, root).collect()
            if r.id is not None and (r.fetched_at, r.tile_order, r.pos) not in refused]


@pytest.mark.parametrize("root", ROOTS)
def test_active_alerts(spark, root):
    root = data_dir(root)
    latest: dict = {}
    for r in feed.response_outcomes(spark, root).collect():
        if r.outcome == "ok":
            latest[r.tile_order] = max(latest.get(r.tile_order, r.fetched_at), r.fetched_at)
    seen = valid_rows(spark, root)
    since = {r.id: r.fetched_at for r in Tables(spark, root).incidents.collect()}
    for r in seen:
        since[r.id] = min(since.get(r.id, r.fetched_at), r.fetched_at)
    now = {}
    for r in sorted(seen, key=lambda r: (-r.fetched_at.timestamp(), r.tile_order, r.pos)):
        if latest[r.tile_order] == r.fetched_at:
            now.setdefault(r.id, r)
    want = [(i, r.fetched_at, since[i], r.tile_order, r.event_type, r.subtype, r.street, r.city, r.lon, r.lat)
            for i, r in now.items()]
    assert want and by_text(jobs.active_alerts(spark, root).collect()) == by_text(want)


@pytest.mark.parametrize("root", ROOTS)
def test_alert_history(spark, root):
    root = data_dir(root)
    rows = spark.createDataFrame([(*r, ) for r in valid_rows(spark, root)],
                                 feed.alert_sightings(spark, root).schema)
    by_id = defaultdict(list)
    for r in sorted(with_raw_fields(rows).collect(), key=lambda r: (r.fetched_at, r.tile_order, r.pos)):
        if not by_id[r.id] or by_id[r.id][-1][0] != r.fetched_at:
            by_id[r.id].append((r.fetched_at, tuple(r[c] for c in situation.STATE)))
    want = []
    for i, states in by_id.items():
        starts = [s for n, s in enumerate(states) if not n or states[n - 1][1] != s[1]]
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(i, n, at, end, *state) for n, ((at, state), end) in enumerate(zip(starts, ends), 1)]
    assert by_text(jobs.alert_history(spark, root).collect()) == by_text(want)
    assert any(r[1] > 1 for r in want)


def distance_km(a, b) -> float:
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("root, km, minutes", [("sf0.01", 1, 30), ("odd", 1, 30), ("odd", 20, 600)])
def test_jams_near_accidents(spark, root, km, minutes):
    incidents = Tables(spark, data_dir(root)).incidents
    rows = with_raw_fields(incidents).collect()
    jams = [(r, r.published_at or r.fetched_at) for r in rows if r.event_type == "JAM"]
    want = []
    for a in rows:
        if a.event_type == "ACCIDENT":
            at = a.published_at or a.fetched_at
            later = [(t - at).total_seconds() for j, t in jams
                     if abs((t - at).total_seconds()) <= 60 * minutes and distance_km(a, j) <= km]
            want.append((a.id, at, sum(x < 0 for x in later), sum(x >= 0 for x in later)))
    found = situation.accident_jam_impact(incidents, km, minutes).collect()
    assert any(w[2] for w in want) and by_text(found) == by_text(want)
