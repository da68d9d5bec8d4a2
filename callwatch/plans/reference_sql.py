"""Shared fragments of the reference SQL (DuckDB dialect) that the tests
run next to the Spark jobs. Each job module builds its full statements from
these, over views named like the tables."""

from callwatch.schemas import CALL_FIELDS

# Archive event time: ISO with up to six fraction digits, or 14 compact digits.
EVENT_TIME_SQL = r"""CASE
  WHEN regexp_full_match(call_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
    THEN try_strptime(substr(call_date_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
         + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(call_date_time, '\.([0-9]+)$', 1), ''), '0'), 6, '0') AS BIGINT))
  WHEN regexp_full_match(call_date_time, '[0-9]{14}')
    THEN try_strptime(substr(call_date_time, 1, 4) || '-' || substr(call_date_time, 5, 2) || '-' || substr(call_date_time, 7, 2)
                      || 'T' || substr(call_date_time, 9, 2) || ':' || substr(call_date_time, 11, 2) || ':' || substr(call_date_time, 13, 2),
                      '%Y-%m-%dT%H:%M:%S')
END"""

# Archive rows with their parsed event time.
ARCHIVE_CTE_SQL = f"archive AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM call_archive)"


def date_sql(column: str) -> str:
    """yyyy-MM-dd, alone or followed by T and a time, as a DATE."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?') "
        f"THEN CAST(try_strptime(substr({column}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


TYPED_ARCHIVE_COLUMNS_SQL = ",\n  ".join(
    date_sql(c) + f" AS {c}" if c in ("report_date", "call_date", "offense_date") else ("event_time AS call_date_time" if c == "call_date_time" else c)
    for c in CALL_FIELDS
)

# Progress reports with copies of a (run_id, batch_id) report removed.
DISTINCT_REPORTS_CTE_SQL = "reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports)"
