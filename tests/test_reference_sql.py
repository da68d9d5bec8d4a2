"""Each relational job equals its reference SQL, run by DuckDB over the same
tables, on a regular and a deliberately dirty table set."""

import pytest

from callwatch.plans import archive_jobs as A
from callwatch.plans import progress_jobs as P
from callwatch.plans import signal_jobs as G
from callwatch.plans import topic_jobs as T
from tests.conftest import assert_same_rows, duck

CASES = [
    (A.hourly_counts, A.HOURLY_COUNTS_SQL),
    (A.call_volume, A.CALL_VOLUME_SQL),
    (A.types_per_window, A.TYPES_PER_WINDOW_SQL),
    (A.enrich_left, A.ENRICH_LEFT_SQL),
    (A.enrich_inner, A.ENRICH_INNER_SQL),
    (A.compact_timestamp, A.COMPACT_TIMESTAMP_SQL),
    (A.unknown_disposition_codes, A.UNKNOWN_DISPOSITION_CODES_SQL),
    (A.lookup_duplicates, A.LOOKUP_DUPLICATES_SQL),
    (A.normalised_type_counts, A.NORMALISED_TYPE_COUNTS_SQL),
    (A.disposition_share_per_type, A.DISPOSITION_SHARE_PER_TYPE_SQL),
    (A.top_types_per_day, A.TOP_TYPES_PER_DAY_SQL),
    (A.top_addresses, A.TOP_ADDRESSES_SQL),
    (A.weekday_hour_profile, A.WEEKDAY_HOUR_PROFILE_SQL),
    (A.field_completeness, A.FIELD_COMPLETENESS_SQL),
    (A.regular_series, A.REGULAR_SERIES_SQL),
    (A.hourly_count_outliers, A.HOURLY_COUNT_OUTLIERS_SQL),
    (A.archive_ingest, A.ARCHIVE_INGEST_SQL),
    (A.call_incidents, A.CALL_INCIDENTS_SQL),
    (A.consolidated_calls, A.CONSOLIDATED_CALLS_SQL),
    (T.topic_replay, T.TOPIC_REPLAY_EARLIEST_SQL),
    (T.duplicate_payloads, T.DUPLICATE_PAYLOADS_SQL),
    (T.partition_offset_summary, T.PARTITION_OFFSET_SUMMARY_SQL),
    (P.progress_table, P.PROGRESS_TABLE_SQL),
    (P.throughput_compare, P.THROUGHPUT_COMPARE_SQL),
    (P.batch_duration_quantiles, P.BATCH_DURATION_QUANTILES_SQL),
    (P.config_significance, P.CONFIG_SIGNIFICANCE_SQL),
    (P.intake_per_trigger, P.INTAKE_PER_TRIGGER_SQL),
    (P.state_growth, P.STATE_GROWTH_SQL),
    (P.restart_replays, P.RESTART_REPLAYS_SQL),
    (P.backlog_runs, P.BACKLOG_RUNS_SQL),
    (G.signal_quality, G.SIGNAL_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_equals_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_addresses_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = {r.day: r.addresses for r in A.distinct_addresses_per_day(spark, tables_dir).collect()}
    exact = dict(duck(tables_dir).execute(A.DISTINCT_ADDRESSES_PER_DAY_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
