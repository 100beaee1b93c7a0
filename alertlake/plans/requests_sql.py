"""Result SQL (DuckDB dialect) stating what the request-log jobs return, over
views named after the tables.  Tests run these and compare with the Spark jobs."""

DISTINCT_REQUESTS = "WITH r AS (SELECT DISTINCT * FROM requests) "

HIT_RATE_PER_WORKLOAD = DISTINCT_REQUESTS + """
SELECT workload, count(*) AS total, count_if(coalesce(hit, false)) AS hits,
       100.0 * count_if(coalesce(hit, false)) / count(*) AS hit_pct
FROM r GROUP BY workload
"""

MEAN_PAUSE_PER_PERIOD = DISTINCT_REQUESTS + """
, b AS (SELECT workload, epoch_us(ts) // 30000000 AS b, interval_ms FROM r)
SELECT workload, to_timestamp(b * 30) AS window_start, to_timestamp(b * 30 + 30) AS window_end,
       count(*) AS requests, coalesce(avg(interval_ms) / 1000.0, 0.0) AS mean_interval_s
FROM b GROUP BY workload, b
"""

CUMULATIVE_HIT_RATE_PER_PERIOD = DISTINCT_REQUESTS + """
, p AS (SELECT workload, epoch_us(ts) // 30000000 AS b, count(*) AS n,
               count_if(coalesce(hit, false)) AS h,
               coalesce(avg(interval_ms) / 1000.0, 0.0) AS m
        FROM r GROUP BY workload, b)
SELECT workload, to_timestamp(b * 30) AS window_start,
       CAST(sum(n) OVER w AS BIGINT) AS total, CAST(sum(h) OVER w AS BIGINT) AS hits,
       100.0 * sum(h) OVER w / sum(n) OVER w AS hit_pct, m AS mean_interval_s
FROM p WINDOW w AS (PARTITION BY workload ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ACCESS_COUNT_PER_KEY = DISTINCT_REQUESTS + """
SELECT workload, item_key, count(DISTINCT request_id) AS freq, max(request_id) AS last_access
FROM r WHERE item_key IS NOT NULL GROUP BY workload, item_key
"""

NEWEST_KEYS_PER_RUN = DISTINCT_REQUESTS + """
SELECT run_id, workload, CAST(rank AS INTEGER) AS rank, request_id, item_key FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, workload ORDER BY request_id DESC) AS rank
  FROM r WHERE item_key IS NOT NULL)
WHERE rank <= 12
"""

TOP_KEYS_PER_WORKLOAD = DISTINCT_REQUESTS + """
, k AS (SELECT workload, item_key, count(*) AS requests, count_if(coalesce(hit, false)) AS hits
        FROM r WHERE item_key IS NOT NULL GROUP BY workload, item_key)
SELECT workload, CAST(rank AS INTEGER) AS rank, item_key, requests, hits,
       100.0 * hits / requests AS hit_pct
FROM (SELECT *, row_number() OVER (PARTITION BY workload ORDER BY requests DESC, item_key ASC)
      AS rank FROM k)
WHERE rank <= 10
"""

PAUSE_PERCENTILES = DISTINCT_REQUESTS + """
, s AS (SELECT workload, interval_ms,
               row_number() OVER (PARTITION BY workload ORDER BY interval_ms) AS rn,
               count(*) OVER (PARTITION BY workload) AS n
        FROM r WHERE interval_ms IS NOT NULL)
SELECT workload, any_value(n) AS n, min(interval_ms) AS min_ms,
       min(interval_ms) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(interval_ms) FILTER (WHERE rn * 100 >= n * 90) AS p90,
       min(interval_ms) FILTER (WHERE rn * 100 >= n * 99) AS p99,
       max(interval_ms) AS max_ms
FROM s GROUP BY workload
"""

HIT_RATE_PER_POPULARITY = DISTINCT_REQUESTS + """
, k AS (SELECT workload, item_key, count(*) AS c, count_if(coalesce(hit, false)) AS h
        FROM r WHERE item_key IS NOT NULL GROUP BY workload, item_key)
SELECT workload,
       CASE WHEN c = 1 THEN '1' WHEN c <= 3 THEN '2-3' WHEN c <= 10 THEN '4-10'
            WHEN c <= 100 THEN '11-100' ELSE '>100' END AS bucket,
       count(*) AS keys, CAST(sum(c) AS BIGINT) AS requests, CAST(sum(h) AS BIGINT) AS hits,
       100.0 * sum(h) / sum(c) AS hit_pct
FROM k GROUP BY ALL
"""

HIT_RATE_PER_EVENT_TYPE = DISTINCT_REQUESTS + """
SELECT r.workload, i.event_type, count(*) AS requests, count_if(coalesce(r.hit, false)) AS hits,
       100.0 * count_if(coalesce(r.hit, false)) / count(*) AS hit_pct
FROM r LEFT JOIN (SELECT DISTINCT id, event_type FROM incidents WHERE id IS NOT NULL) i
  ON i.id = r.item_key
WHERE r.item_key IS NOT NULL
GROUP BY ALL
"""

RUN_SUMMARY = DISTINCT_REQUESTS + """
SELECT run_id, workload, count(*) AS requests, count_if(item_key IS NULL) AS failed,
       count_if(coalesce(hit, false)) AS hits,
       100.0 * count_if(coalesce(hit, false)) / count(*) AS hit_pct,
       min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(avg(interval_ms) / 1000.0, 0.0) AS mean_interval_s
FROM r GROUP BY run_id, workload
"""

RECENT_KEY_REPEATS = DISTINCT_REQUESTS + """
, p AS (SELECT *, row_number() OVER (PARTITION BY run_id, workload ORDER BY request_id) AS pos
        FROM r WHERE item_key IS NOT NULL),
q AS (SELECT *, lag(pos) OVER (PARTITION BY run_id, workload, item_key ORDER BY request_id) AS prev
      FROM p)
SELECT run_id, workload, count(*) AS requests, count_if(pos - prev <= 12) AS repeats,
       100.0 * count_if(pos - prev <= 12) / count(*) AS repeat_pct
FROM q GROUP BY run_id, workload
"""

IDLE_GAP_SESSIONS = DISTINCT_REQUESTS + """
, g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS st
        FROM r WINDOW w AS (PARTITION BY workload ORDER BY ts, request_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY workload ORDER BY ts, request_id
                              ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT workload, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT run_id) AS runs
FROM s GROUP BY workload, sid
"""

REUSE_DISTANCE_BRUTE_FORCE = """
WITH r AS (SELECT DISTINCT request_id, run_id, workload, item_key FROM requests
           WHERE item_key IS NOT NULL),
p AS (SELECT *, lag(request_id) OVER (PARTITION BY run_id, workload, item_key
                                      ORDER BY request_id) AS prev FROM r)
SELECT p.request_id, p.run_id, p.workload, p.item_key, p.prev AS prev_request_id,
       CASE WHEN p.prev IS NULL THEN NULL ELSE
         (SELECT count(DISTINCT x.item_key) FROM r x
          WHERE x.run_id = p.run_id AND x.workload = p.workload
            AND x.request_id > p.prev AND x.request_id < p.request_id) END AS reuse_distance
FROM p
"""
