"""Reports over time against plain Python over the same rows."""

from __future__ import annotations

import json

import pytest

from alertlake.operators import feed
from alertlake.plans import cache, events, requests
from alertlake.plans.feed import feed_ingest_batch
from alertlake.sources.tables import Tables
from tests.conftest import data_dir

ROOTS = ["sf0.01", "odd"]


def _valid(spark, root):
    rows = feed.valid_sightings(feed.sightings(Tables(spark, root).responses)).collect()
    return sorted({(r.fetched_at, r.tile_order, r.pos, r.id, r.event_type) for r in rows}, key=str)


def test_draws_match_numbered_rows(spark):
    from hashlib import md5
    root = data_dir("sf0.1")
    rows = sorted((r.fetched_at, r.tile_order, r.pos, r.id or "") for r in Tables(
        spark, root).incidents.select("fetched_at", "tile_order", "pos", "id").collect())
    found = {r.draw: r.id or "" for r in events.sample_with_replacement(spark, root).collect()}
    place = lambda d: int(md5(f"42:{d}".encode()).hexdigest()[:15], 16) % len(rows)
    assert found == {d: rows[place(d)][3] for d in range(1000)}


def test_retention_that_cuts_in_the_middle(spark):
    """Retention over a large log equals a plain running sum, twice in a row."""
    from alertlake.operators import cache as operators
    t = Tables(spark, data_dir("sf0.1"))
    budgets = spark.createDataFrame([("uniform", "FIFO", 3_000_000, 100)],
                                    "workload string, policy string, max_bytes bigint, fill_pct int")
    entries = operators.current_entries(t.writes, budgets).where("workload = 'uniform'")
    none = spark.createDataFrame([], "workload string, item_key string, freq bigint, last_access bigint")
    total, want = 0, {}
    for r in sorted(entries.collect(), key=lambda r: -r.first_seq):
        total += r.size_bytes
        want[r.item_key] = total <= 3_000_000
    for _ in range(2):
        found = operators.retain(entries, none, budgets, num_ranges=20).collect()
        assert {r.item_key: r.retained for r in found} == want
    assert len(set(want.values())) == 2
    assert cache.cache_store_contents(spark, data_dir("sf0.01")).count() > 0


def test_bodies_must_be_one_json_value(spark):
    """Made-up bodies, some with text after the object, and one with a repeated member."""
    alert = '{"uuid": "a", "type": "JAM", "type": "ACCIDENT", "location": {"x": 1, "y": 2}}'
    bodies = {f'{{"alerts": [{alert}]}}': "ok", f'{{"alerts": [{alert}]}} ': "ok",
              '{"alerts": [1]} trailing': "malformed", '{"alerts": [1]}{"alerts": [1]}': "malformed",
              '{"alerts": [1]}, {"a": 1}': "malformed", '{"alerts": [1]}] x': "malformed",
              '{"alerts": [1]},"x"] y': "malformed", '{"alerts": []}': "empty", "[1]": "malformed"}
    rows = [(None, i, 200, body, None) for i, body in enumerate(bodies)]
    from alertlake.sources.schemas import RESPONSES
    responses = spark.createDataFrame(rows, RESPONSES)
    found = {r.tile_order: r.outcome for r in feed.response_outcomes(responses).collect()}
    assert [found[i] for i in range(len(rows))] == list(bodies.values())
    types = {r.event_type for r in feed.sightings(responses).collect()}
    assert types == {"ACCIDENT"}
