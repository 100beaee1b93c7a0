"""Result SQL (DuckDB dialect) stating what the event-store, spatial and feed
outcome jobs return, over views named after the tables."""

_INCIDENT_COLUMNS = ("id, event_type, subtype, street, city, location, timestamp, raw_data, "
                     "lon, lat, fetched_at, tile_order, pos")

TEN_OF_TYPE_IN_ARRIVAL_ORDER = f"""
SELECT CAST(row_number() OVER (ORDER BY fetched_at, tile_order, pos) AS INTEGER) AS rank,
       {_INCIDENT_COLUMNS}
FROM (SELECT * FROM incidents WHERE event_type = 'ACCIDENT'
      ORDER BY fetched_at, tile_order, pos LIMIT 10)
"""

EVENT_COUNT = "SELECT count(*) AS events FROM incidents"

SEEDED_RANDOM_EVENT = f"""
SELECT {_INCIDENT_COLUMNS} FROM incidents
ORDER BY md5('42:' || coalesce(id, '')) LIMIT 1
"""

SEEDED_BERNOULLI_SAMPLE = """
SELECT id, event_type, lon, lat FROM incidents
WHERE ('0x' || substr(md5('42:' || coalesce(id, '')), 1, 15))::BIGINT < 11529215046068470
"""

FIVE_PER_TYPE = """
SELECT event_type, CAST(rank AS INTEGER) AS rank, id, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY event_type
                               ORDER BY md5('42:' || coalesce(id, '')), id) AS rank
  FROM incidents)
WHERE rank <= 5
"""

DRAWS_WITH_REPLACEMENT = """
WITH n AS (SELECT row_number() OVER (ORDER BY fetched_at, tile_order, pos) - 1 AS idx,
                  id, event_type FROM incidents),
c AS (SELECT count(*) AS total FROM incidents),
d AS (SELECT range AS draw,
             ('0x' || substr(md5('42:' || CAST(range AS VARCHAR)), 1, 15))::BIGINT AS h
      FROM range(1000))
SELECT d.draw, n.id, n.event_type FROM d, c JOIN n ON TRUE
WHERE c.total > 0 AND n.idx = d.h % c.total
"""

MISSING_AND_BLANK_FIELDS = """
SELECT field, count(*) AS rows, count_if(v IS NULL) AS nulls,
       count_if(v IS NOT NULL AND regexp_matches(v, '^\\s*$')) AS blanks
FROM (SELECT 'id' AS field, id AS v FROM incidents UNION ALL
      SELECT 'event_type', event_type FROM incidents UNION ALL
      SELECT 'subtype', subtype FROM incidents UNION ALL
      SELECT 'street', street FROM incidents UNION ALL
      SELECT 'city', city FROM incidents)
GROUP BY field
"""

TYPE_SUBTYPE_COUNTS = """
SELECT event_type, subtype, count(*) AS events FROM incidents GROUP BY ALL
"""

TOP_STREETS_FOLDED = """
WITH k AS (SELECT lower(trim(regexp_replace(street, '\\s+', ' ', 'g'))) AS street_key
           FROM incidents WHERE street IS NOT NULL),
c AS (SELECT street_key, count(*) AS events FROM k WHERE street_key <> '' GROUP BY street_key)
SELECT CAST(row_number() OVER (ORDER BY events DESC, street_key) AS INTEGER) AS rank,
       street_key, events
FROM c ORDER BY events DESC, street_key LIMIT 10
"""

STORE_VIOLATIONS = """
SELECT 'duplicate_id' AS rule, id, count(*) AS rows FROM incidents
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'extra_null_id', NULL, count(*) FROM incidents WHERE id IS NULL HAVING count(*) > 1
UNION ALL
SELECT 'invalid_point', id, count(*) FROM incidents
WHERE NOT coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) GROUP BY id
UNION ALL
SELECT 'location_mismatch', id, count(*) FROM incidents
WHERE NOT (coalesce(location.type = 'Point', false)
           AND location.coordinates IS NOT DISTINCT FROM [lon, lat])
GROUP BY id
"""

EVENTS_IN_RECTANGLE = """
SELECT id, lon, lat, event_type FROM incidents
WHERE lon BETWEEN -70.70 AND -70.55 AND lat BETWEEN -33.50 AND -33.40
"""

EVENTS_WITHIN_RADIUS = """
WITH d AS (SELECT id, lon, lat,
  2 * 6371.0088 * asin(least(1.0, sqrt(
      pow(sin((radians(lat) - radians(-33.44)) / 2), 2)
    + cos(radians(-33.44)) * cos(radians(lat))
      * pow(sin((radians(lon) - radians(-70.65)) / 2), 2)))) AS distance_km
  FROM incidents)
SELECT * FROM d WHERE distance_km <= 1.5
"""

SECTOR_OF_EVENT = """
SELECT i.id, i.lon, i.lat, s.tile_order AS sector_tile, s.sector
FROM incidents i LEFT JOIN (
  SELECT i2.id AS iid, i2.fetched_at, i2.tile_order AS t, i2.pos, min(s2.tile_order) AS tile
  FROM incidents i2 JOIN sectors s2
    ON i2.lon BETWEEN s2.lon_left AND s2.lon_right AND i2.lat BETWEEN s2.lat_bottom AND s2.lat_top
  GROUP BY ALL) m
  ON m.fetched_at = i.fetched_at AND m.t = i.tile_order AND m.pos = i.pos
LEFT JOIN sectors s ON s.tile_order = m.tile
"""

SECTOR_TYPE_COUNTS = """
WITH t AS (""" + SECTOR_OF_EVENT.replace("SELECT i.id, i.lon, i.lat,", "SELECT i.event_type,") + """)
SELECT sector_tile, sector, event_type, count(*) AS events FROM t GROUP BY ALL
"""

GRID_CELL_DENSITY = """
WITH c AS (SELECT CAST(floor(lon * 100) AS BIGINT) AS cell_x, CAST(floor(lat * 100) AS BIGINT)
                  AS cell_y, event_type FROM incidents),
t AS (SELECT cell_x, cell_y, event_type, count(*) AS n FROM c GROUP BY ALL),
best AS (SELECT cell_x, cell_y, event_type AS top_type FROM (
           SELECT *, row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY n DESC, event_type)
             AS r FROM t WHERE event_type IS NOT NULL) WHERE r = 1)
SELECT cell_x, cell_y, CAST(sum(n) AS BIGINT) AS events, any_value(best.top_type) AS top_type
FROM t LEFT JOIN best USING (cell_x, cell_y) GROUP BY cell_x, cell_y
"""

RESPONSE_OUTCOMES = """
WITH r AS (SELECT DISTINCT fetched_at, tile_order, http_status, body FROM responses),
j AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS js FROM r),
k AS (SELECT *, json_type(js) AS body_type, json_type(js, '$.alerts') AS alerts_type FROM j),
c AS (SELECT *, CASE
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN js IS NULL OR body_type <> 'OBJECT'
             OR (alerts_type IS NOT NULL AND alerts_type NOT IN ('ARRAY', 'NULL')) THEN 'malformed'
        WHEN alerts_type IS NULL OR alerts_type = 'NULL'
             OR json_array_length(js, '$.alerts') = 0 THEN 'empty'
        ELSE 'ok' END AS outcome FROM k)
SELECT fetched_at, tile_order, http_status, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN json_array_length(js, '$.alerts') ELSE 0 END AS INTEGER)
         AS alerts
FROM c
"""

FETCHED_PER_CYCLE_AND_SECTOR = "WITH o AS (" + RESPONSE_OUTCOMES + """)
SELECT fetched_at, tile_order, CAST(sum(alerts) AS BIGINT) AS fetched FROM o
GROUP BY GROUPING SETS ((fetched_at, tile_order), (fetched_at))
"""

OUTCOMES_PER_HOUR = "WITH o AS (" + RESPONSE_OUTCOMES + """)
SELECT to_timestamp((epoch_us(fetched_at) // 3600000000) * 3600) AS hour, tile_order,
       count(*) AS responses, count_if(outcome = 'ok') AS ok, count_if(outcome = 'empty') AS empty,
       count_if(outcome = 'http_error') AS http_error, count_if(outcome = 'malformed') AS malformed,
       CAST(sum(alerts) AS BIGINT) AS alerts
FROM o GROUP BY ALL
"""

LANDING_DELAY_PER_SECTOR = """
WITH r AS (SELECT DISTINCT fetched_at, tile_order, landed_at FROM responses),
d AS (SELECT tile_order, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay FROM r)
SELECT tile_order, count(*) AS responses, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count_if(delay > 3600) AS late
FROM d GROUP BY tile_order
"""

EVENTS_PER_HOUR_OF_DAY = """
SELECT CAST((epoch_us(fetched_at) % 86400000000) // 3600000000 AS INTEGER) AS hour, event_type,
       count(*) AS events
FROM incidents GROUP BY ALL
"""
