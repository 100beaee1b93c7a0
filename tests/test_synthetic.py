"""The synthetic request log against its own rules, counted in plain Python."""

from __future__ import annotations

from collections import Counter
from statistics import fmean, pstdev

import pytest

from alertlake.operators.synthetic import numbered_ids, request_log
from alertlake.plans.requests import synthetic_request_log
from alertlake.sources.tables import Tables
from tests.conftest import data_dir


def shares_match(found: Counter, wanted: Counter) -> bool:
    return all(abs(found[k] / found.total() - wanted[k] / wanted.total()) < 0.01 for k in wanted | found)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shares_and_pauses(spark, name):
    kinds = {r.id: r.event_type for r in Tables(spark, data_dir(name)).incidents.collect() if r.id is not None}
    rows = synthetic_request_log(spark, data_dir(name)).collect()
    for workload, mean, spread, reuse in (("uniform", 2000, 577.6, 0), ("normal", 2500, 600, 0.25)):
        own = sorted((r for r in rows if r.workload == workload), key=lambda r: r.request_no)
        assert [r.request_no for r in own] == list(range(1, 100_001))
        assert abs(fmean(r.reused for r in own) - reuse) < 0.01
        pauses = [r.interval_ms for r in own]
        assert min(pauses) >= 0 and abs(fmean(pauses) - mean) < 10 and abs(pstdev(pauses) - spread) < 10
        assert shares_match(Counter(kinds[r.item_key] for r in own if not r.reused), Counter(kinds.values()))


def test_reused_keys_are_recent(spark):
    events = spark.range(100_000).selectExpr("string(id) id")
    rows = request_log(events, 20_000).where("workload = 'normal'").orderBy("request_no").collect()
    fresh, back = [], Counter()
    for r in rows:
        if r.reused:
            back[fresh[:-13:-1].index(r.item_key)] += 1
        else:
            fresh.append(r.item_key)
    assert not rows[0].reused and shares_match(back, Counter(range(12)))


def test_same_rows_on_any_partitioning(spark):
    events = spark.range(500).selectExpr("string(id) id")
    one, other = (sorted(request_log(events.repartition(n), 2000).collect()) for n in (1, 7))
    assert one == other
    assert sorted(r.number for r in numbered_ids(events).collect()) == list(range(500))
    assert request_log(events.selectExpr("string(null) id"), 2000).count() == 0
