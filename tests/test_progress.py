"""Progress analytics on made-up progress records, plus recording progress
from a real stream."""

import datetime as dt
import json
import os
import statistics
import tempfile
import time

import pytest

from callwatch.operators import progress as P
from callwatch.schemas import PROGRESS_SCHEMA
from callwatch.sources.progress import read_progress
from callwatch.sources.topic import file_topic
from callwatch.streaming import queries as Q
from callwatch.streaming.progress import ProgressRecorder
from callwatch.streaming.runner import run_available
from tests.streamfiles import call_payload, write_batch

# Published per-batch processing rates of two ten-batch runs, used as a
# golden input for the throughput comparison.
DEFAULT_RATES = [0.675, 1.047, 1.621, 1.765, 2.027, 1.932, 1.912, 1.697, 2.029, 2.140]
CUSTOM_RATES = [0.751, 0.927, 1.560, 1.696, 1.962, 1.880, 1.856, 2.175, 2.065, 2.253]

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _report(run, batch, config, rate, rows=10, ms=5000, state=None, start='{"t": {"0": 0}}', end='{"t": {"0": 10}}', query="q", ts=None):
    return {
        "query_id": query,
        "run_id": run,
        "name": None,
        "config": config,
        "batch_id": batch,
        "timestamp": ts or T0 + dt.timedelta(seconds=10 * batch),
        "num_input_rows": rows,
        "input_rows_per_second": None if batch == 0 else 1.0,
        "processed_rows_per_second": rate,
        "duration_ms": {"add_batch": 1, "get_batch": 1, "latest_offset": 1, "query_planning": 1, "trigger_execution": ms, "wal_commit": 1},
        "event_time_watermark": None,
        "state_operators": state or [],
        "sources": [{"description": "s", "start_offset": start, "end_offset": end, "num_input_rows": rows, "input_rows_per_second": None, "processed_rows_per_second": rate}],
        "sink_description": "sink",
    }


@pytest.fixture(scope="module")
def published(spark):
    rows = [_report("d", i, "default", r, query="qd") for i, r in enumerate(DEFAULT_RATES)]
    rows += [_report("c", i, "custom", r, query="qc") for i, r in enumerate(CUSTOM_RATES)]
    rows.append(dict(rows[3]))  # a report logged twice
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def test_throughput_compare_on_published_rates(published):
    got = {r.config: r for r in P.throughput_by_config(P.steady_rates(published)).collect()}
    for config, rates in [("default", DEFAULT_RATES), ("custom", CUSTOM_RATES)]:
        warm = rates[2:]
        r = got[config]
        assert r.batches == 8
        assert r.mean_rate == pytest.approx(statistics.mean(warm))
        assert r.median_rate == pytest.approx(statistics.median(warm))
        assert r.stddev_rate == pytest.approx(statistics.stdev(warm))
        assert (r.min_rate, r.max_rate) == (min(warm), max(warm))
    assert got["default"].mean_rate == pytest.approx(1.890, abs=5e-4)
    assert got["custom"].mean_rate == pytest.approx(1.931, abs=5e-4)


def test_rate_differences_ignore_a_constant(spark):
    fast, slow, noisy = [5.0, 5.1, 5.2, 5.1], [1.0, 1.1, 1.2, 1.3], [0.0, 9.0, 2.0, 8.0]
    rows = [(c, r) for c, rates in (("fast", fast), ("slow", slow), ("noisy", noisy), ("single", [1.0])) for r in rates]
    rates = spark.createDataFrame(rows, "config string, rate double")
    found = {(r.config_a, r.config_b): r for r in P.rate_differences(rates).collect()}
    assert {pair: r.faster for pair, r in found.items()} == {("fast", "slow"): "fast", ("fast", "noisy"): None, ("noisy", "slow"): None}
    error = (statistics.variance(fast) / 4 + statistics.variance(slow) / 4) ** 0.5
    assert found["fast", "slow"].low == pytest.approx(statistics.mean(fast) - statistics.mean(slow) - 1.96 * error)
    shifted = {(r.config_a, r.config_b): r for r in P.rate_differences(rates.selectExpr("config", "rate + 1000 AS rate")).collect()}
    for pair, r in found.items():
        assert (shifted[pair].low, shifted[pair].high) == (pytest.approx(r.low), pytest.approx(r.high))


def test_nearest_rank_quantiles(spark):
    ms = [100, 400, 200, 300, 1000, 250, 260, 270, 280, 290, 5000, 7]
    rows = [_report("r", i, "c", 1.0, ms=m) for i, m in enumerate(ms)]
    got = P.duration_quantiles(P.steady_rates(spark.createDataFrame(rows, PROGRESS_SCHEMA))).first()
    kept = sorted(ms[2:])
    assert got.batches == 10 and got.max_ms == max(kept)
    assert got.p50_ms == kept[4] and got.p95_ms == kept[9]


def test_offset_mismatches(spark):
    rows = [
        _report("r", 0, "c", 1.0),
        _report("r", 1, "c", 1.0, start='{"t": {"0": 10}}', end='{"t": {"0": 25, "1": 3}}', rows=18),
        _report("r", 2, "c", 1.0, start='{"t": {"0": 25}}', end='{"t": {"0": 40}}', rows=10),
        _report("r", 3, "c", 1.0, start="not json", end='{"t": {"0": 40}}', rows=0),
    ]
    got = {(r.batch_id, r.span) for r in P.offset_mismatches(spark.createDataFrame(rows, PROGRESS_SCHEMA)).collect()}
    assert got == {(2, 15), (3, None)}


def test_batch_table_takes_latest_rerun_and_sums_state(spark):
    state = [{"operator_name": "a", "num_rows_total": 5, "num_rows_updated": 1, "memory_used_bytes": 1, "num_rows_dropped_by_watermark": 0},
             {"operator_name": "b", "num_rows_total": 7, "num_rows_updated": 1, "memory_used_bytes": 1, "num_rows_dropped_by_watermark": 0}]
    rows = [_report("r1", 4, "c", 1.0, state=state), _report("r2", 4, "c", 2.0, ts=T0 + dt.timedelta(hours=1), state=state[:1])]
    row = P.batch_table(spark.createDataFrame(rows, PROGRESS_SCHEMA)).first()
    assert (row.run_id, row.state_rows, row.processed_rows_per_second) == ("r2", 5, 2.0)


def test_recorded_progress_reads_back(spark):
    work = tempfile.mkdtemp(prefix="progress-")
    topic = os.path.join(work, "topic")
    t = dt.datetime(2026, 3, 6, 6, 0)
    for i in range(3):
        write_batch(topic, i, [(0, i * 2 + j, t, call_payload(f"p{i}{j}", t.strftime("%Y-%m-%dT%H:%M:%S"))) for j in range(2)])
    folder = os.path.join(work, "progress")
    recorder = ProgressRecorder(spark, folder, "test_config")
    spark.streams.addListener(recorder)
    try:
        env = file_topic(spark, topic, streaming=True, max_files_per_trigger=1)
        run_available(Q.hour_label_counts(env), os.path.join(work, "cp"), sink_format="memory", query_name="progress_probe")
        deadline = dt.datetime.now() + dt.timedelta(seconds=20)
        while len([f for f in os.listdir(folder) if f.endswith(".json")] if os.path.isdir(folder) else []) < 3 and dt.datetime.now() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(recorder)
    reports = read_progress(spark, os.path.join(folder, "*.json"), fmt="json")
    table = P.batch_table(reports).collect()
    assert sorted(r.num_input_rows for r in table if r.num_input_rows) == [2, 2, 2]
    assert {r.config for r in table} == {"test_config"}
    assert all(r.state_rows is not None for r in table if r.num_input_rows)
    first = sorted(f for f in os.listdir(folder) if f.endswith(".json") and not f.startswith("."))[0]
    assert json.loads(open(os.path.join(folder, first)).read())["config"] == "test_config"
