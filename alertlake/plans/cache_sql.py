"""Result SQL (DuckDB dialect) stating what the cache jobs return, over views
named after the tables.  Tests run these and compare with the Spark jobs."""

# Distinct writes with their size, oversize writes removed, compacted per key.
_ENTRIES = """
w AS (SELECT DISTINCT * FROM writes),
s AS (SELECT w.*, coalesce(size_bytes, strlen(item_key) + strlen(value)) AS size FROM w),
f AS (SELECT s.* FROM s LEFT JOIN budgets b USING (workload)
      WHERE b.workload IS NULL OR s.size * 100 <= b.max_bytes * b.fill_pct),
e AS (SELECT workload, item_key, arg_max(value, seq) AS value, arg_max(size, seq) AS size_bytes,
             min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT seq) AS puts
      FROM f GROUP BY workload, item_key),
k AS (SELECT workload, item_key, count(DISTINCT request_id) AS freq,
             max(request_id) AS last_access
      FROM (SELECT DISTINCT * FROM requests) WHERE item_key IS NOT NULL
      GROUP BY workload, item_key),
c AS (SELECT e.*, b.policy, b.max_bytes, b.fill_pct, k.freq, k.last_access,
             sum(e.size_bytes) OVER (
               PARTITION BY e.workload
               ORDER BY CASE WHEN b.policy = 'FIFO' THEN e.first_seq ELSE k.freq END DESC NULLS LAST,
                        CASE WHEN b.policy = 'FIFO' THEN NULL ELSE k.last_access END DESC NULLS LAST,
                        e.item_key ASC
               ROWS UNBOUNDED PRECEDING) AS cum
      FROM e JOIN budgets b USING (workload) LEFT JOIN k USING (workload, item_key)),
contents AS (SELECT workload, policy, item_key, value, size_bytes, first_seq, last_seq
             FROM c WHERE cum * 100 <= max_bytes * fill_pct)
"""

OVERSIZE_WRITES = """
WITH w AS (SELECT DISTINCT * FROM writes),
s AS (SELECT w.*, coalesce(size_bytes, strlen(item_key) + strlen(value)) AS size FROM w)
SELECT s.seq, s.workload, s.item_key, s.size AS size_bytes,
       CAST(b.max_bytes * b.fill_pct // 100 AS BIGINT) AS usable_bytes
FROM s JOIN budgets b USING (workload)
WHERE s.size * 100 > b.max_bytes * b.fill_pct
"""

COMPACTED_ENTRIES = "WITH " + _ENTRIES + """
SELECT workload, item_key, value, size_bytes, first_seq, last_seq, puts FROM e
"""

FIFO_RETENTION = "WITH " + _ENTRIES + """
SELECT e.workload, e.item_key, e.first_seq, e.size_bytes,
       sum(e.size_bytes) OVER (PARTITION BY e.workload ORDER BY e.first_seq DESC
                               ROWS UNBOUNDED PRECEDING) * 100 <= b.max_bytes * b.fill_pct
         AS retained
FROM e JOIN budgets b USING (workload) WHERE e.workload = 'uniform'
"""

LFU_RETENTION = "WITH " + _ENTRIES + """
SELECT e.workload, e.item_key, k.freq, k.last_access, e.size_bytes,
       sum(e.size_bytes) OVER (PARTITION BY e.workload
                               ORDER BY k.freq DESC NULLS LAST, k.last_access DESC NULLS LAST,
                                        e.item_key ASC
                               ROWS UNBOUNDED PRECEDING) * 100 <= b.max_bytes * b.fill_pct
         AS retained
FROM e JOIN budgets b USING (workload) LEFT JOIN k USING (workload, item_key)
WHERE e.workload = 'normal'
"""

CACHE_CONTENTS = "WITH " + _ENTRIES + "SELECT * FROM contents"

CACHE_USAGE = "WITH " + _ENTRIES + """
, held AS (SELECT workload, count(*) AS items, sum(size_bytes) AS used_bytes FROM contents
           GROUP BY workload),
dropped AS (SELECT workload, count(*) AS dropped FROM c WHERE cum * 100 > max_bytes * fill_pct
            GROUP BY workload),
over AS (SELECT s.workload, count(*) AS oversize FROM s JOIN budgets b USING (workload)
         WHERE s.size * 100 > b.max_bytes * b.fill_pct GROUP BY s.workload)
SELECT b.workload, b.policy, b.max_bytes,
       CAST(coalesce(items, 0) AS BIGINT) AS items,
       CAST(coalesce(used_bytes, 0) AS BIGINT) AS used_bytes,
       CAST(coalesce(dropped, 0) AS BIGINT) AS dropped,
       CAST(coalesce(oversize, 0) AS BIGINT) AS oversize
FROM budgets b LEFT JOIN held USING (workload) LEFT JOIN dropped USING (workload)
LEFT JOIN over USING (workload)
"""

LOOKUPS_AGAINST_CONTENTS = "WITH " + _ENTRIES + """
SELECT r.request_id, r.workload, r.item_key, c2.value IS NOT NULL AS found, c2.value
FROM (SELECT DISTINCT request_id, workload, item_key FROM requests) r
LEFT JOIN contents c2 ON c2.workload = r.workload AND c2.item_key = r.item_key
"""

CHANGED_VALUES = """
WITH w AS (SELECT DISTINCT * FROM writes),
t AS (SELECT *, lag(value) OVER (PARTITION BY workload, item_key ORDER BY seq) AS prev,
             row_number() OVER (PARTITION BY workload, item_key ORDER BY seq DESC) AS rd
      FROM w)
SELECT workload, item_key, count(DISTINCT seq) AS puts, count(DISTINCT value) AS distinct_values,
       min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(bool_or(rd = 1 AND prev IS NOT NULL AND prev <> value), false) AS changed_last
FROM t GROUP BY workload, item_key HAVING count(DISTINCT value) >= 2
"""

WRITE_CHURN_PER_DAY = """
WITH w AS (SELECT DISTINCT * FROM writes),
s AS (SELECT w.*, coalesce(size_bytes, strlen(item_key) + strlen(value)) AS size,
             seq > min(seq) OVER (PARTITION BY workload, item_key) AS rewrite FROM w),
d AS (SELECT DISTINCT request_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM requests)
SELECT s.workload, d.day, count(*) AS puts, count(DISTINCT s.item_key) AS distinct_keys,
       count_if(s.rewrite) AS rewrites, CAST(sum(s.size) AS BIGINT) AS bytes
FROM s JOIN d ON d.request_id = s.seq
GROUP BY s.workload, d.day
"""
