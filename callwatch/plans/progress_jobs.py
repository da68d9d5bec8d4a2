"""Batch jobs over streaming progress reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callwatch.operators import progress as P
from callwatch.plans.common import progress
from callwatch.plans.reference_sql import DISTINCT_REPORTS_CTE_SQL
from callwatch.session import run_dir
from callwatch.streaming.sinks import write_table


def progress_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per query batch, written as a table and read back."""
    table = P.batch_table(progress(spark, tables_dir))
    return write_table(table, os.path.join(run_dir(spark, "progress_table"), "batches"))


def _steady_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and times of steady batches, written once: every statistic reads these few columns, not the reports."""
    return write_table(P.steady_rates(progress(spark, tables_dir)), os.path.join(run_dir(spark, "steady_rates"), "rates"))


def throughput_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput per configuration over steady, non-empty batches."""
    return P.throughput_by_config(_steady_rates(spark, tables_dir))


def config_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one configuration is really faster than another, or the gap is noise."""
    return P.rate_differences(P.steady_rates(progress(spark, tables_dir)))


def batch_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th-percentile batch time per configuration."""
    return P.duration_quantiles(_steady_rates(spark, tables_dir))


def intake_per_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows per trigger by configuration."""
    return P.intake_by_config(progress(spark, tables_dir))


def state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming state size per query over its batches."""
    return P.state_growth(progress(spark, tables_dir))


def restart_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarts and re-run batches per streaming query."""
    return P.restarts(progress(spark, tables_dir))


def offset_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose input rows disagree with their source offset ranges."""
    return P.offset_mismatches(progress(spark, tables_dir))


def backlog_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose batches were processed more slowly than rows arrived."""
    return P.backlog(progress(spark, tables_dir))


# Reference SQL (DuckDB) over views named like the tables.

PROGRESS_TABLE_SQL = f"""WITH {DISTINCT_REPORTS_CTE_SQL}
SELECT query_id, batch_id, run_id, config, name, timestamp, num_input_rows, processed_rows_per_second,
       duration_ms.trigger_execution AS trigger_execution_ms,
       CASE WHEN len(state_operators) > 0 THEN CAST(list_sum(list_transform(state_operators, lambda x: x.num_rows_total)) AS BIGINT) END AS state_rows
FROM reports
QUALIFY row_number() OVER (PARTITION BY query_id, batch_id ORDER BY timestamp DESC, run_id DESC) = 1"""

_STEADY_CTE_SQL = f"""{DISTINCT_REPORTS_CTE_SQL},
steady AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY batch_id) > 2)"""

THROUGHPUT_COMPARE_SQL = f"""WITH {_STEADY_CTE_SQL}
SELECT config, CAST(count(*) AS BIGINT) AS batches, avg(processed_rows_per_second) AS mean_rate,
       median(processed_rows_per_second) AS median_rate, min(processed_rows_per_second) AS min_rate,
       max(processed_rows_per_second) AS max_rate, stddev_samp(processed_rows_per_second) AS stddev_rate
FROM steady WHERE num_input_rows > 0 GROUP BY config"""

CONFIG_SIGNIFICANCE_SQL = f"""WITH {_STEADY_CTE_SQL},
stats AS (SELECT config, count(*) AS n, avg(processed_rows_per_second) AS m, var_samp(processed_rows_per_second) AS v
          FROM steady WHERE num_input_rows > 0 GROUP BY config HAVING count(*) >= 2),
pairs AS (SELECT a.config AS config_a, b.config AS config_b, a.m - b.m AS difference, sqrt(a.v / a.n + b.v / b.n) AS standard_error
          FROM stats a JOIN stats b ON a.config < b.config)
SELECT *, difference - 1.96 * standard_error AS low, difference + 1.96 * standard_error AS high,
       CASE WHEN difference - 1.96 * standard_error > 0 THEN config_a WHEN difference + 1.96 * standard_error < 0 THEN config_b END AS faster
FROM pairs"""

BATCH_DURATION_QUANTILES_SQL = f"""WITH {_STEADY_CTE_SQL},
kept AS (SELECT config, duration_ms.trigger_execution AS ms FROM steady
         WHERE num_input_rows > 0 AND duration_ms.trigger_execution IS NOT NULL),
ranked AS (SELECT config, ms, row_number() OVER (PARTITION BY config ORDER BY ms) AS rn, count(*) OVER (PARTITION BY config) AS n FROM kept)
SELECT config, CAST(max(n) AS BIGINT) AS batches,
       min(ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
       min(ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
       max(ms) AS max_ms
FROM ranked GROUP BY config"""

INTAKE_PER_TRIGGER_SQL = f"""WITH {DISTINCT_REPORTS_CTE_SQL},
m AS (SELECT *, max(num_input_rows) OVER (PARTITION BY config) AS top FROM reports)
SELECT config, CAST(count(*) AS BIGINT) AS batches, CAST(count(*) FILTER (WHERE num_input_rows = 0) AS BIGINT) AS empty_batches,
       max(num_input_rows) AS max_rows, avg(num_input_rows) AS mean_rows,
       CAST(count(*) FILTER (WHERE num_input_rows = top) AS BIGINT) AS batches_at_max
FROM m GROUP BY config"""

STATE_GROWTH_SQL = f"""WITH batches AS ({PROGRESS_TABLE_SQL})
SELECT query_id, CAST(count(*) AS BIGINT) AS batches, arg_min(state_rows, batch_id) AS first_state_rows,
       arg_max(state_rows, batch_id) AS last_state_rows, max(state_rows) AS max_state_rows
FROM batches WHERE state_rows IS NOT NULL GROUP BY query_id"""

RESTART_REPLAYS_SQL = f"""WITH {DISTINCT_REPORTS_CTE_SQL},
per_batch AS (SELECT query_id, batch_id, count(DISTINCT run_id) AS runs FROM reports GROUP BY 1, 2)
SELECT r.query_id, CAST(count(DISTINCT r.run_id) AS BIGINT) AS runs, CAST(count(DISTINCT r.run_id) - 1 AS BIGINT) AS restarts,
       CAST((SELECT count(*) FROM per_batch p WHERE p.query_id = r.query_id AND p.runs >= 2) AS BIGINT) AS replayed_batches,
       CAST(count(DISTINCT r.batch_id) AS BIGINT) AS batches, min(r.timestamp) AS first_timestamp, max(r.timestamp) AS last_timestamp
FROM reports r GROUP BY r.query_id"""

BACKLOG_RUNS_SQL = f"""WITH {DISTINCT_REPORTS_CTE_SQL}
SELECT run_id, CAST(count(*) AS BIGINT) AS batches,
       CAST(count(*) FILTER (WHERE processed_rows_per_second < input_rows_per_second) AS BIGINT) AS behind_batches,
       count(*) FILTER (WHERE processed_rows_per_second < input_rows_per_second) / count(*) AS share_behind
FROM reports WHERE num_input_rows > 0 AND input_rows_per_second IS NOT NULL GROUP BY run_id"""
