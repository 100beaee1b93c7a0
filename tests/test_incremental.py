"""Jobs whose work follows what is new: change tables, entries kept up to date, and a stream
that knows the ids of its store.  The alerts and documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from alertlake.operators import cache, geo
from alertlake.sources.landing import load_store_dump
from alertlake.sources.schemas import BUDGETS, INCIDENTS, RESPONSES, SECTORS, WRITES
from alertlake.sources.store import ChangeTable, EventStore
from alertlake.sources.tables import Tables
from alertlake.streaming import feed as streams
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
DRAIN = {"availableNow": True}


def test_change_table_folds_its_batches(spark, tmp_path):
    """Keys repeat, one is null, a batch is written twice and one is empty."""
    table = ChangeTable(spark, f"{tmp_path}/t", "k STRING, v INT", ["k"], fold=3)
    assert table.read().count() == 0 and table.next_batch() == 0
    want = {}
    for n in range(11):
        changes = {} if n == 6 else {f"k{n % 4}": n, None: n}
        for _ in range(2 if n in (3, 5) else 1):
            table.write(spark.createDataFrame(list(changes.items()), "k STRING, v INT"), n)
        want |= changes
        assert {r.k: r.v for r in table.read().collect()} == want
        assert table.next_batch() == n + 1 and table.read().columns == ["k", "v"]
    assert all("group=3" in file for file in table.read().inputFiles())


def test_entries_follow_the_put_log(spark, tmp_path):
    """Merging the log in parts gives what compacting it whole does."""
    t = Tables(spark, data_dir("sf0.01"))
    ends = [r[0] for r in t.writes.selectExpr(
        "explode(percentile(seq, array(0.3, 0.31, 0.8, 1.0)))").collect()]
    table = ChangeTable(spark, f"{tmp_path}/t", cache.upsert_latest(t.writes, t.budgets).schema,
                        ["workload", "item_key"], fold=2)
    for n, end in enumerate([*ends, ends[-1]]):
        logged = t.writes.where(f"seq <= {end}")
        table.write(cache.merge_puts(logged, t.budgets, table.read()), n)
    whole = cache.upsert_latest(t.writes, t.budgets)
    assert table.read().exceptAll(whole).isEmpty() and table.read().count() == whole.count() > 0


def test_merging_reads_later_puts_only(spark):
    budgets = spark.createDataFrame([("w", "FIFO", 100, 100)], BUDGETS)
    writes = spark.createDataFrame([(1, "w", "a", "1", 9), (2, "w", "b", "2", 9), (3, "w", "b", "3", 8),
                                    (4, "w", "c", "4", 101), (3, "w", "b", "3", 8)], WRITES)
    entries = cache.upsert_latest(writes.where("seq <= 2"), budgets)
    got = [tuple(r) for r in cache.merge_puts(writes, budgets, entries).collect()]
    assert got == [("w", "b", "3", 8, 2, 3, 2)]


def _alert(uid, x=1.0):
    return {"uuid": uid, "type": "JAM", "location": {"x": x, "y": 1.0}}


def test_ingest_stream_knows_the_ids_of_its_base(spark, tmp_path):
    """Stored ids never return, refused points claim no id, and restarts go on from there."""
    def land(name, *answers):
        rows = [(T0 + dt.timedelta(hours=h), tile, 200, json.dumps({"alerts": alerts}), T0)
                for h, tile, alerts in answers]
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")

    point = {"type": "Point", "coordinates": [1.0, 1.0]}
    spark.createDataFrame([("old", "JAM", None, None, None, point, T0, "{}", 1.0, 1.0, T0, 0, 0)],
                          INCIDENTS).write.parquet(f"{tmp_path}/base")
    store = EventStore(spark, f"{tmp_path}/store", base_paths=(f"{tmp_path}/base",))

    def appended(batch):
        return sorted((r.id or "", r.tile_order, r.pos) for r in
                      spark.read.parquet(store.batch_path(batch)).collect())

    def ingest():
        streams.ingest_stream(spark, f"{tmp_path}/in/*", store, f"{tmp_path}/out", f"{tmp_path}/check",
                              DRAIN, wait=True)

    land("a", (1, 0, [_alert("old"), _alert("x", 999.0), _alert("y")]), (0, 1, [_alert("y"), _alert("y")]))
    ingest()
    assert appended(0) == [("y", 1, 0)]
    land("b", (0, 0, [_alert("y"), _alert("old"), _alert(None), _alert(None), _alert("x")]), (2, 0, []))
    ingest()
    assert appended(1) == [("", 0, 2), ("x", 0, 4)]
    land("c", (3, 0, [_alert(None), _alert("x"), _alert("z")]))
    ingest()
    assert appended(2) == [("z", 0, 2)]
    inserts = spark.read.parquet(f"{tmp_path}/out/insert_outcomes").where("batch_id = 1")
    assert sorted((r.fetched_at.hour, r.inserted, r.duplicate, r.invalid) for r in inserts.collect()) == [
        (10, 2, 3, 0), (12, 0, 0, 0)]


def test_sectors_of_very_different_sizes(spark):
    """A sector around the globe, a continent, small ones and one without area."""
    sectors = [(5, "world", 90.0, -90.0, -180.0, 180.0), (3, "continent", 12.0, -55.0, -82.0, -34.0),
               (4, "town", -33.4, -33.5, -70.7, -70.6), (1, "street", -33.45, -33.46, -70.65, -70.64),
               (2, "point", -20.0, -20.0, -60.0, -60.0)]
    points = [(-70.645, -33.455), (-70.61, -33.41), (-60.0, -20.0), (-60.0, -20.01), (10.0, 50.0),
              (180.0, 90.0), (-180.0, -90.0), (-34.0, 12.0), (-34.0, 12.1), (None, None)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id INT, lon DOUBLE, lat DOUBLE")
    found = geo.assign_sector(rows, spark.createDataFrame(sectors, SECTORS)).collect()
    want = {i: min((n for n, _, top, bottom, left, right in sectors
                    if lon is not None and left <= lon <= right and bottom <= lat <= top), default=None)
            for i, (lon, lat) in enumerate(points)}
    assert {r.id: r.sector_tile for r in found} == want and len(found) == len(points)
    none = geo.assign_sector(rows, spark.createDataFrame([], SECTORS))
    assert {r.sector for r in none.collect()} == {None}


def test_retention_by_use_cuts_within_equal_counts(spark):
    """Entries with equal counts, some never asked for, against a plain running sum."""
    entries = [("w", f"k{i}", "v", i % 7 + 1, i, i) for i in range(1, 200)]
    freq = [("w", f"k{i}", i % 3 + 1, 1000 - i) for i in range(1, 200) if i % 4]
    uses = {key: (n, last) for _, key, n, last in freq}
    for budget in (0, 5, 150, 400, 650, 10_000):
        total, want = 0, set()
        for _, key, _, size, *_ in sorted(entries, key=lambda e: (*(-u for u in uses.get(e[1], (0, 0))), e[1])):
            total += size
            want |= {key} if total <= budget else set()
        got = cache.retain(
            spark.createDataFrame(entries, "workload STRING, item_key STRING, value STRING, "
                                           "size_bytes BIGINT, first_seq BIGINT, last_seq BIGINT"),
            spark.createDataFrame(freq, "workload STRING, item_key STRING, freq BIGINT, last_access BIGINT"),
            spark.createDataFrame([("w", "LFU", budget, 100)], BUDGETS), num_ranges=3).collect()
        assert {r.item_key for r in got if r.retained} == want and len(got) == len(entries)


def test_store_dump(spark, tmp_path):
    """Texts, nulls, payloads of every kind and times with and without fractions."""
    def document(n, uid, date, raw, location=True):
        return {"_id": {"$oid": f"{n:024x}"}, "id": uid, "event_type": None, "subtype": " é\n", "street": "",
                "city": "null", "location": {"type": "Point", "coordinates": [-70.5, -33]} if location else None,
                "timestamp": {"$date": date}, "raw_data": raw}

    documents = [document(1, "a", "2026-03-02T10:00:00.123Z", {"n": 1.50, "deep": [{"x": None}]}),
                 document(2, None, "2026-03-02T10:00:00Z", "text", location=False),
                 document(3, "A", "2026-03-02T07:00:00.5-03:00", {})]
    (tmp_path / "dump").mkdir()
    for n, part in enumerate((documents[:1], documents[1:])):
        (tmp_path / "dump" / f"{n}.json").write_text("\n".join(map(json.dumps, part)), encoding="utf-8")
    for _ in range(2):
        rows = {r.id: r for r in load_store_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/t").collect()}
        assert len(rows) == 3
    assert "_id" not in rows["a"] and rows["a"].subtype == " é\n" and rows["a"].event_type is None
    assert [json.loads(rows[i].raw_data) for i in ("a", None, "A")] == [d["raw_data"] for d in documents]
    assert [rows[i].timestamp.microsecond for i in ("a", None, "A")] == [123_000, 0, 500_000]
    assert rows["A"].timestamp.hour == 10 and (rows["a"].lon, rows["a"].lat) == (-70.5, -33.0)
    assert rows[None].location is None and rows[None].lon is None
