"""Declared schemas (Spark DDL) of the stored and landed tables.

Reading with a declared schema keeps jobs stable when a landing holds files
written by different producers, and lets streaming sources start without
schema inference.
"""

RESPONSES = (
    "fetched_at TIMESTAMP, tile_order INT, http_status INT, body STRING, "
    "landed_at TIMESTAMP")

INCIDENTS = (
    "id STRING, event_type STRING, subtype STRING, street STRING, city STRING, "
    "location STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>, "
    "timestamp TIMESTAMP, raw_data STRING, lon DOUBLE, lat DOUBLE, "
    "fetched_at TIMESTAMP, tile_order INT, pos INT")

SECTORS = (
    "tile_order INT, sector STRING, lat_top DOUBLE, lat_bottom DOUBLE, "
    "lon_left DOUBLE, lon_right DOUBLE")

BUDGETS = (
    "workload STRING, policy STRING, max_bytes BIGINT, fill_pct INT")

REQUESTS = (
    "request_id BIGINT, run_id BIGINT, ts TIMESTAMP, workload STRING, "
    "item_key STRING, hit BOOLEAN, interval_ms BIGINT")

WRITES = (
    "seq BIGINT, workload STRING, item_key STRING, value STRING, "
    "size_bytes BIGINT")

ENTRIES = (
    "workload STRING, item_key STRING, value STRING, size_bytes BIGINT, "
    "first_seq BIGINT, last_seq BIGINT")

SCHEMAS = {
    "responses": RESPONSES,
    "polls": RESPONSES,
    "incidents": INCIDENTS,
    "sectors": SECTORS,
    "budgets": BUDGETS,
    "requests": REQUESTS,
    "writes": WRITES,
}

INCIDENT_COLUMNS = ["id", "event_type", "subtype", "street", "city", "location",
                    "timestamp", "raw_data", "lon", "lat", "fetched_at", "tile_order", "pos"]
