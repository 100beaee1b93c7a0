"""Each job against the SQL that states its result, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from alertlake.plans import cache, cache_sql, events, events_sql, geo, feed
from alertlake.plans import requests as rq
from alertlake.plans import requests_sql
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows, sql_rows

CASES = [
    (rq.hit_rate, requests_sql.HIT_RATE_PER_WORKLOAD),
    (rq.mean_interval, requests_sql.MEAN_PAUSE_PER_PERIOD),
    (rq.running_hit_rate, requests_sql.CUMULATIVE_HIT_RATE_PER_PERIOD),
    (rq.key_frequency, requests_sql.ACCESS_COUNT_PER_KEY),
    (rq.latest_n, requests_sql.NEWEST_KEYS_PER_RUN),
    (rq.top_requested_keys, requests_sql.TOP_KEYS_PER_WORKLOAD),
    (rq.interval_percentiles, requests_sql.PAUSE_PERCENTILES),
    (rq.hit_rate_by_popularity, requests_sql.HIT_RATE_PER_POPULARITY),
    (rq.hit_rate_by_event_type, requests_sql.HIT_RATE_PER_EVENT_TYPE),
    (rq.run_summary, requests_sql.RUN_SUMMARY),
    (rq.recent_buffer_reuse, requests_sql.RECENT_KEY_REPEATS),
    (rq.request_sessions, requests_sql.IDLE_GAP_SESSIONS),
    (rq.reuse_distance, requests_sql.REUSE_DISTANCE_BRUTE_FORCE),
    (cache.reject_oversize, cache_sql.OVERSIZE_WRITES),
    (cache.upsert_latest, cache_sql.COMPACTED_ENTRIES),
    (cache.retain_newest, cache_sql.FIFO_RETENTION),
    (cache.retain_hottest, cache_sql.LFU_RETENTION),
    (cache.cache_store_contents, cache_sql.CACHE_CONTENTS),
    (cache.store_usage, cache_sql.CACHE_USAGE),
    (cache.lookup_keys, cache_sql.LOOKUPS_AGAINST_CONTENTS),
    (cache.value_drift, cache_sql.CHANGED_VALUES),
    (cache.write_churn, cache_sql.WRITE_CHURN_PER_DAY),
    (events.event_api_by_type, events_sql.TEN_OF_TYPE_IN_ARRIVAL_ORDER),
    (events.event_api_count, events_sql.EVENT_COUNT),
    (events.event_api_random, events_sql.SEEDED_RANDOM_EVENT),
    (events.bernoulli_sample_events, events_sql.SEEDED_BERNOULLI_SAMPLE),
    (events.stratified_sample_by_type, events_sql.FIVE_PER_TYPE),
    (events.sample_with_replacement, events_sql.DRAWS_WITH_REPLACEMENT),
    (events.missing_field_report, events_sql.MISSING_AND_BLANK_FIELDS),
    (events.type_subtype_matrix, events_sql.TYPE_SUBTYPE_COUNTS),
    (events.street_hotspots, events_sql.TOP_STREETS_FOLDED),
    (events.hourly_type_profile, events_sql.EVENTS_PER_HOUR_OF_DAY),
    (events.store_integrity_check, events_sql.STORE_VIOLATIONS),
    (geo.events_in_bbox, events_sql.EVENTS_IN_RECTANGLE),
    (geo.events_near_point, events_sql.EVENTS_WITHIN_RADIUS),
    (geo.assign_sector, events_sql.SECTOR_OF_EVENT),
    (geo.sector_type_counts, events_sql.SECTOR_TYPE_COUNTS),
    (geo.grid_density, events_sql.GRID_CELL_DENSITY),
    (feed.response_outcomes, events_sql.RESPONSE_OUTCOMES),
    (feed.cycle_totals, events_sql.FETCHED_PER_CYCLE_AND_SECTOR),
    (feed.feed_health_hourly, events_sql.OUTCOMES_PER_HOUR),
    (feed.landing_delay, events_sql.LANDING_DELAY_PER_SECTOR),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), sql_rows(duck(root), sql))
