"""Batch jobs over the call archive and the code lookup."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.times import parse_event_time
from callwatch.operators import calls as C
from callwatch.operators import series as S
from callwatch.operators.consolidation import consolidated
from callwatch.operators.forecast import hourly_forecast
from callwatch.operators.incidents import incidents
from callwatch.operators.joins import enrich
from callwatch.operators.quality import field_completeness as completeness
from callwatch.plans.common import HOUR_SECONDS, SPAN_DAYS, SPAN_HOURS, SPAN_ORIGIN, archive, lookup
from callwatch.plans.reference_sql import ARCHIVE_CTE_SQL, TYPED_ARCHIVE_COLUMNS_SQL
from callwatch.schemas import CALL_FIELDS, CALL_TEXT_SCHEMA
from callwatch.session import run_dir, table_path, use_utc
from callwatch.sources.archive import quarantine_reason, read_archive, typed_calls
from callwatch.sources.lookup import duplicate_codes
from callwatch.sources.topic import DEFAULT_TOPIC

TYPE = "original_crime_type_name"


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived calls per type, disposition code and event-hour label."""
    return C.hourly_counts(archive(spark, tables_dir)).select(TYPE, "disposition", "call_date_hour", "count")


def udf_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts keyed by a label that a Python function computes (an
    Arrow-batched UDF, for labels no date pattern can express); with the
    hour function used here it equals ``hourly_counts``."""
    from callwatch.functions.times import label_udf

    def hour_text(ts):
        return ts.strftime("%Y/%m/%d %H")

    calls = archive(spark, tables_dir)
    label = label_udf(hour_text)
    return (
        calls.select(TYPE, "disposition", label(F.col("event_time")).alias("call_date_hour"))
        .groupBy(TYPE, "disposition", "call_date_hour")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def call_volume(spark: SparkSession, tables_dir: str, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Archived calls per time frame named by a date-time pattern."""
    return C.call_volume(archive(spark, tables_dir), pattern)


def types_per_window(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Calls of each type per fixed event-time window."""
    return C.window_counts(archive(spark, tables_dir), size=size, by=[TYPE])


def _enriched(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    calls = archive(spark, tables_dir).select("crime_id", TYPE, "disposition", F.col("event_time").alias("call_date_time"))
    return enrich(calls, lookup(spark, tables_dir), how=how).select(
        "crime_id", TYPE, "disposition", "description", "call_date_time"
    )


def enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived call with its disposition description (null if unknown)."""
    return _enriched(spark, tables_dir, "left")


def enrich_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived calls whose disposition code is known, with its description."""
    return _enriched(spark, tables_dir, "inner")


def compact_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text, parsed from ISO or compact form."""
    use_utc(spark)
    raw = read_archive(spark, table_path(tables_dir, "call_archive"))
    return (
        raw.filter(F.col("call_date_time").isNotNull())
        .groupBy("call_date_time")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("call_date_time", parse_event_time(F.col("call_date_time"), accept_compact=True).alias("event_time"), "rows")
    )


def unknown_disposition_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disposition texts that match no lookup code."""
    return C.unknown_codes(archive(spark, tables_dir), lookup(spark, tables_dir))


def lookup_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes listed more than once."""
    return duplicate_codes(lookup(spark, tables_dir))


def normalised_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per call type with case and white space folded."""
    return C.normalised_type_counts(archive(spark, tables_dir))


def disposition_share_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each type's calls per disposition code."""
    return C.disposition_shares(archive(spark, tables_dir)).select(TYPE, "disposition", "calls", "share")


def top_types_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent call types of each day."""
    return C.top_per_day(archive(spark, tables_dir), TYPE, k).select(
        "day", F.col("rank").cast("int").alias("rank"), TYPE, "calls"
    )


def top_addresses(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k addresses with the most distinct calls on each day."""
    return C.top_per_day(archive(spark, tables_dir), "address", k, distinct_of="crime_id").select(
        "day", F.col("rank").cast("int").alias("rank"), "address", "calls"
    )


def distinct_addresses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct call addresses per day."""
    return C.distinct_per_day(archive(spark, tables_dir), "address")


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls by weekday and hour of day over the reporting span."""
    return C.weekday_hour_profile(spark, archive(spark, tables_dir), SPAN_ORIGIN, SPAN_DAYS)


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of each archive column."""
    use_utc(spark)
    return completeness(read_archive(spark, table_path(tables_dir, "call_archive")), CALL_FIELDS)


def _hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bucket_counts(archive(spark, tables_dir), SPAN_ORIGIN, SPAN_HOURS, HOUR_SECONDS)


def regular_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly call counts per type over the span, empty hours as zero."""
    return S.fill_series(_hourly_type_counts(spark, tables_dir), SPAN_ORIGIN, SPAN_HOURS, HOUR_SECONDS)


def hourly_count_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a call type was far busier than its usual."""
    return S.count_outliers(regular_series(spark, tables_dir))


def _call_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _hourly_type_counts(spark, tables_dir).select(
        TYPE, F.lit(SPAN_HOURS).cast("bigint").alias("n_samples"), "n", F.col("calls").cast("double").alias("value")
    )
    spectrum = S.fourier(counts, [TYPE], one_sided=True).withColumn("dt", F.lit(float(HOUR_SECONDS)))
    return S.amplitude_spectrum(spectrum, double_nyquist=True, inclusive_axis=True)


def call_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided amplitude spectrum of hourly call counts per type."""
    return _call_spectrum(spark, tables_dir).select(TYPE, "k", "frequency_hz", "amplitude")


def spectrum_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant cycle of each call type's hourly counts."""
    peaks = S.peak_bins(_call_spectrum(spark, tables_dir), [TYPE], abs_tol=1e-9)
    return peaks.select(
        TYPE, "k", "frequency_hz", (F.lit(float(SPAN_HOURS)) / F.col("k")).alias("period_hours"), "amplitude"
    )


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archive into a typed call table and a quarantine table;
    returns the typed table as written."""
    use_utc(spark)
    raw = read_archive(spark, table_path(tables_dir, "call_archive"))
    out = run_dir(spark, "archive_ingest")
    # Scanned twice: parsing again is cheaper than keeping the whole archive on the executors.
    tagged = raw.withColumn("reason", quarantine_reason())
    typed_calls(tagged.filter(F.col("reason").isNull())).write.parquet(os.path.join(out, "calls"))
    tagged.filter(F.col("reason").isNotNull()).write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "calls"))


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every archived call as one JSON message into a file-backed
    topic (envelope Parquet); returns key, value and topic as written."""
    from callwatch.sources.publish import publish_files

    use_utc(spark)
    raw = spark.read.schema(CALL_TEXT_SCHEMA).parquet(table_path(tables_dir, "call_archive"))
    out = os.path.join(run_dir(spark, "topic_publish"), "topic")
    publish_files(raw, out, topic)
    return spark.read.parquet(out).select("key", "value", "topic")


def call_incidents(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Calls of one type at one address, at most an hour apart, as one incident."""
    return incidents(archive(spark, tables_dir), ["address", TYPE], gap_seconds)


def consolidated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per call, naming the fields on which its archive records disagree."""
    raw = read_archive(spark, table_path(tables_dir, "call_archive"))
    return consolidated(raw, "crime_id", [f for f in CALL_FIELDS if f != "crime_id"])


def call_load_forecast(spark: SparkSession, tables_dir: str, days: int = 23) -> DataFrame:
    """Expected calls of each type in each hour of the week after the span's first ``days`` days."""
    return hourly_forecast(archive(spark, tables_dir), SPAN_ORIGIN, 24 * days)


# Reference SQL (DuckDB) over views named like the tables; the tests compare
# each job with its statement.

HOURLY_COUNTS_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT original_crime_type_name, disposition, strftime(event_time, '%Y/%m/%d %H') AS call_date_hour, CAST(count(*) AS BIGINT) AS count
FROM archive GROUP BY ALL"""

CALL_VOLUME_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT strftime(event_time, '%Y-%m-%d') AS label, CAST(count(*) AS BIGINT) AS calls FROM archive GROUP BY ALL"""

TYPES_PER_WINDOW_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       original_crime_type_name, CAST(count(*) AS BIGINT) AS calls
FROM archive WHERE event_time IS NOT NULL GROUP BY ALL"""

ENRICH_LEFT_SQL = f"""WITH {ARCHIVE_CTE_SQL}, codes AS (SELECT DISTINCT disposition_code, description FROM radio_codes)
SELECT a.crime_id, a.original_crime_type_name, a.disposition, c.description, a.event_time AS call_date_time
FROM archive a LEFT JOIN codes c ON a.disposition = c.disposition_code"""

ENRICH_INNER_SQL = f"""WITH {ARCHIVE_CTE_SQL}, codes AS (SELECT DISTINCT disposition_code, description FROM radio_codes)
SELECT a.crime_id, a.original_crime_type_name, a.disposition, c.description, a.event_time AS call_date_time
FROM archive a JOIN codes c ON a.disposition = c.disposition_code"""

COMPACT_TIMESTAMP_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT call_date_time, any_value(event_time) AS event_time, CAST(count(*) AS BIGINT) AS rows
FROM archive WHERE call_date_time IS NOT NULL GROUP BY call_date_time"""

UNKNOWN_DISPOSITION_CODES_SQL = r"""WITH codes AS (SELECT DISTINCT disposition_code FROM radio_codes)
SELECT disposition, CAST(count(*) AS BIGINT) AS calls,
       upper(regexp_replace(disposition, '^\s+|\s+$', '', 'g')) IN (SELECT disposition_code FROM codes) AS near_match
FROM call_archive
WHERE disposition IS NOT NULL AND disposition NOT IN (SELECT disposition_code FROM codes)
GROUP BY disposition"""

LOOKUP_DUPLICATES_SQL = """SELECT disposition_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT description) AS BIGINT) AS descriptions
FROM radio_codes GROUP BY disposition_code HAVING count(*) >= 2"""

NORMALISED_TYPE_COUNTS_SQL = r"""SELECT type_key, CAST(count(*) AS BIGINT) AS calls, CAST(count(DISTINCT original_crime_type_name) AS BIGINT) AS spellings
FROM (SELECT original_crime_type_name,
             lower(regexp_replace(regexp_replace(original_crime_type_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS type_key
      FROM call_archive)
WHERE type_key IS NOT NULL AND type_key <> '' GROUP BY type_key"""

DISPOSITION_SHARE_PER_TYPE_SQL = """SELECT original_crime_type_name, disposition, CAST(count(*) AS BIGINT) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY original_crime_type_name) AS share
FROM call_archive GROUP BY 1, 2"""

TOP_TYPES_PER_DAY_SQL = f"""WITH {ARCHIVE_CTE_SQL},
counted AS (SELECT CAST(event_time AS DATE) AS day, original_crime_type_name, CAST(count(*) AS BIGINT) AS calls
            FROM archive WHERE event_time IS NOT NULL AND original_crime_type_name IS NOT NULL GROUP BY ALL)
SELECT day, rank, original_crime_type_name, calls FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY calls DESC, original_crime_type_name) AS INTEGER) AS rank FROM counted)
WHERE rank <= 5"""

TOP_ADDRESSES_SQL = f"""WITH {ARCHIVE_CTE_SQL},
counted AS (SELECT CAST(event_time AS DATE) AS day, address, CAST(count(DISTINCT crime_id) AS BIGINT) AS calls
            FROM archive WHERE event_time IS NOT NULL AND address IS NOT NULL AND crime_id IS NOT NULL GROUP BY ALL)
SELECT day, rank, address, calls FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY calls DESC, address) AS INTEGER) AS rank FROM counted)
WHERE rank <= 3"""

DISTINCT_ADDRESSES_PER_DAY_EXACT_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT address) AS BIGINT) AS addresses
FROM archive WHERE event_time IS NOT NULL AND address IS NOT NULL GROUP BY ALL"""

WEEKDAY_HOUR_PROFILE_SQL = f"""WITH {ARCHIVE_CTE_SQL},
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(w), range(0, 24) u(h)),
days AS (SELECT CAST(isodow(DATE '2026-03-01' + CAST(i AS INTEGER)) AS INTEGER) AS weekday, count(*) AS n FROM range(0, 30) r(i) GROUP BY 1),
c AS (SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS calls
      FROM archive WHERE event_time >= TIMESTAMP '2026-03-01' AND event_time < TIMESTAMP '2026-03-31' GROUP BY 1, 2)
SELECT grid.weekday, grid.hour, CAST(coalesce(c.calls, 0) AS BIGINT) AS calls, coalesce(c.calls, 0) / days.n AS mean_per_day
FROM grid LEFT JOIN c USING (weekday, hour) LEFT JOIN days USING (weekday)"""

FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values
FROM call_archive"""
    for c in CALL_FIELDS
)

REGULAR_SERIES_SQL = f"""WITH {ARCHIVE_CTE_SQL},
c AS (SELECT original_crime_type_name, date_diff('hour', TIMESTAMP '2026-03-01', date_trunc('hour', event_time)) AS n,
             count(DISTINCT crime_id) AS calls
      FROM archive
      WHERE original_crime_type_name IS NOT NULL AND event_time >= TIMESTAMP '2026-03-01' AND event_time < TIMESTAMP '2026-03-31'
      GROUP BY 1, 2),
types AS (SELECT DISTINCT original_crime_type_name FROM c)
SELECT t.original_crime_type_name, CAST(r.n AS BIGINT) AS n, TIMESTAMP '2026-03-01' + r.n * INTERVAL 1 HOUR AS hour_start,
       CAST(coalesce(c.calls, 0) AS BIGINT) AS calls
FROM types t CROSS JOIN range(0, 720) r(n) LEFT JOIN c ON c.original_crime_type_name = t.original_crime_type_name AND c.n = r.n"""

HOURLY_COUNT_OUTLIERS_SQL = f"""WITH series AS ({REGULAR_SERIES_SQL}),
stats AS (SELECT original_crime_type_name, avg(calls) AS mean, stddev_pop(calls) AS sd FROM series GROUP BY 1)
SELECT s.original_crime_type_name, s.hour_start, s.calls, st.mean, st.sd
FROM series s JOIN stats st USING (original_crime_type_name) WHERE s.calls > st.mean + 3 * st.sd"""

ARCHIVE_INGEST_SQL = f"""WITH {ARCHIVE_CTE_SQL}
SELECT {TYPED_ARCHIVE_COLUMNS_SQL}
FROM archive WHERE crime_id IS NOT NULL AND (call_date_time IS NULL OR event_time IS NOT NULL)"""

CALL_INCIDENTS_SQL = f"""WITH {ARCHIVE_CTE_SQL},
kept AS (SELECT address, original_crime_type_name, event_time, crime_id FROM archive
         WHERE event_time IS NOT NULL AND address IS NOT NULL AND original_crime_type_name IS NOT NULL),
marked AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
           FROM kept WINDOW w AS (PARTITION BY address, original_crime_type_name ORDER BY event_time)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY address, original_crime_type_name ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT address, original_crime_type_name, min(event_time) AS first_call, max(event_time) AS last_call, CAST(count(DISTINCT crime_id) AS BIGINT) AS calls
FROM numbered GROUP BY address, original_crime_type_name, incident"""

_OTHER_FIELDS = [f for f in CALL_FIELDS if f != "crime_id"]
_ONE_VALUE_SQL = "count(DISTINCT {0}) + CAST(count({0}) < count(*) AS INTEGER) = 1"
CONSOLIDATED_CALLS_SQL = f"""SELECT crime_id,
{", ".join(f"CASE WHEN {_ONE_VALUE_SQL.format(f)} THEN min({f}) END AS {f}" for f in _OTHER_FIELDS)},
CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT call_archive) AS BIGINT) AS distinct_records,
list_filter([{", ".join(f"CASE WHEN NOT {_ONE_VALUE_SQL.format(f)} THEN '{f}' END" for f in sorted(_OTHER_FIELDS))}], lambda x: x IS NOT NULL) AS conflicts
FROM call_archive GROUP BY crime_id"""
