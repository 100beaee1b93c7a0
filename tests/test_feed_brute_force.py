"""Feed jobs against a plain-Python reading of the same responses."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from alertlake.plans import events, feed
from tests.conftest import data_dir


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(el, key):
    v = el.get(key) if isinstance(el, dict) else None
    return v if isinstance(v, str) else None


def brute_force(root):
    """Outcomes, sightings (with reasons) and first sightings, in Python."""
    resp = pd.read_parquet(f"{root}/responses.parquet").drop_duplicates(["fetched_at", "tile_order"])
    outcomes, sights = {}, []
    for r in resp.itertuples():
        key = (r.fetched_at.tz_convert("UTC").tz_localize(None), int(r.tile_order))
        status = None if pd.isna(r.http_status) else int(r.http_status)
        if status is None or not 200 <= status <= 299:
            outcomes[key] = ("http_error", 0)
            continue
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or ("alerts" in doc and doc["alerts"] is not None
                                         and not isinstance(doc["alerts"], list)):
            outcomes[key] = ("malformed", 0)
            continue
        alerts = doc.get("alerts")
        if not alerts:
            outcomes[key] = ("empty", 0)
            continue
        outcomes[key] = ("ok", len(alerts))
        for pos, el in enumerate(alerts):
            loc = el.get("location") if isinstance(el, dict) else None
            x = loc.get("x") if isinstance(loc, dict) else None
            y = loc.get("y") if isinstance(loc, dict) else None
            if x is None or y is None:
                reason = "missing"
            elif not (_number(x) and _number(y)):
                reason = "not_number"
            elif not (-180 <= x <= 180 and -90 <= y <= 90):
                reason = "out_of_range"
            else:
                reason = None
            sights.append(dict(
                key=key + (pos,), id=_text(el, "uuid"), event_type=_text(el, "type"),
                subtype=_text(el, "subtype"), street=_text(el, "street"), city=_text(el, "city"),
                lon=float(x) if _number(x) else None, lat=float(y) if _number(y) else None,
                raw=el, reason=reason))
    first = {}
    for s in sorted((s for s in sights if s["reason"] is None), key=lambda s: s["key"]):
        first.setdefault(s["id"], s)
    return outcomes, sights, first


def _ts(v):
    return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None \
        else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_dir(request.param)
    return root, brute_force(root)


def test_outcomes(spark, case):
    root, (outcomes, _, _) = case
    got = {(_ts(r.fetched_at), r.tile_order): (r.outcome, r.alerts)
           for r in feed.response_outcomes(spark, root).collect()}
    assert got == outcomes


def test_sightings_and_payloads(spark, case):
    root, (_, sights, _) = case
    got = {(_ts(r.fetched_at), r.tile_order, r.pos): r for r in feed.alert_sightings(spark, root).collect()}
    assert len(got) == len(sights)
    for s in sights:
        g = got[s["key"]]
        assert (g.id, g.event_type, g.subtype, g.street, g.city) == \
            (s["id"], s["event_type"], s["subtype"], s["street"], s["city"])
        assert (g.lon, g.lat) == (s["lon"], s["lat"])
        assert json.loads(g.raw_data) == s["raw"]
        assert _ts(g.timestamp) == s["key"][0]


def test_rejected_reasons(spark, case):
    root, (_, sights, _) = case
    want = {s["key"]: s["reason"] for s in sights if s["reason"]}
    got = {(_ts(r.fetched_at), r.tile_order, r.pos): r.reason
           for r in feed.rejected_alerts(spark, root).collect()}
    assert got == want


def test_first_sighting(spark, case):
    root, (_, _, first) = case
    got = {r.id: (_ts(r.fetched_at), r.tile_order, r.pos)
           for r in feed.first_sighting(spark, root).collect()}
    assert got == {k: v["key"] for k, v in first.items()}


def test_ingest_appends_unstored_first_sightings(spark, case):
    root, (_, sights, first) = case
    stored = pd.read_parquet(f"{root}/incidents.parquet")["id"]
    stored_ids = set(stored.dropna()) | ({None} if stored.isna().any() else set())
    want = {k for k in first if k not in stored_ids}
    got = [r.id for r in feed.feed_ingest_batch(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_insert_outcomes_add_up(spark, case):
    root, (outcomes, sights, first) = case
    rows = feed.insert_outcomes(spark, root).collect()
    assert len(rows) == len(outcomes)
    fetched = Counter()
    for s in sights:
        fetched[s["key"][:2]] += 1
    for r in rows:
        key = (_ts(r.fetched_at), r.tile_order)
        assert r.inserted + r.duplicate + r.invalid == fetched[key]
        assert r.invalid == sum(1 for s in sights if s["key"][:2] == key and s["reason"])


def test_alert_lifetimes_and_revisions(spark, case):
    root, (_, sights, _) = case
    valid = [s for s in sights if s["reason"] is None and s["id"] is not None]
    by_id = {}
    for s in valid:
        by_id.setdefault(s["id"], []).append(s)
    got = {r.id: r for r in feed.alert_lifetimes(spark, root).collect()}
    assert set(got) == set(by_id)
    for i, ss in by_id.items():
        g = got[i]
        assert g.sightings == len(ss)
        assert g.cycles == len({s["key"][0] for s in ss})
        assert g.tiles == len({s["key"][1] for s in ss})
    revised = {}
    for i, ss in by_id.items():
        types = {s["event_type"] for s in ss if s["event_type"] is not None}
        if len(types) >= 2:
            ss = sorted(ss, key=lambda s: s["key"])
            revised[i] = (ss[0]["event_type"], ss[-1]["event_type"], len(types))
    got = {r.id: (r.first_type, r.last_type, r.types) for r in feed.alert_revisions(spark, root).collect()}
    assert got == revised


def test_rerun_of_a_landing_appends_nothing(spark):
    from alertlake.session import fresh_path
    from alertlake.sources.store import EventStore
    from alertlake.sources.tables import Tables
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    work = fresh_path(spark, "rerun")
    store = EventStore(spark, f"{work}/store", base_paths=(t.path("incidents"),))
    first = feed.ingest_landing(t.responses, store, f"{work}/out", 1).appended.count()
    again = feed.ingest_landing(t.responses, store, f"{work}/out", 1).appended.count()
    later = feed.ingest_landing(t.responses, store, f"{work}/out", 2).appended.count()
    assert first == again and later == 0
    ids = store.read().select("id").collect()
    assert len(ids) == len({r.id for r in ids})


def test_accidents_from_feed_is_by_type_over_first_sightings(spark):
    root = data_dir("sf0.001")
    rows = feed.accidents_from_feed(spark, root).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.event_type == "ACCIDENT" for r in rows)
    assert events.event_api_by_type(spark, root).count() <= 10
