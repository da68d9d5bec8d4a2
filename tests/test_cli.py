"""The command line: publish the archive to a file-backed topic, then run the
long-lived count on it until the query is stopped."""

import datetime as dt
import json
import os
import tempfile
import threading
import time

from callwatch.cli import main
from callwatch.sources.topic import file_topic
from callwatch.streaming.tables import current_rows
from tests.streamfiles import call_payload, write_batch, write_lookup


def test_publish_writes_a_readable_topic(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-publish-"), "topic")
    assert main(["publish", "--archive", os.path.join(sf001, "call_archive.parquet"), "--out", out]) == 0
    topic = file_topic(spark, out, streaming=False)
    assert topic.count() == spark.read.parquet(os.path.join(sf001, "call_archive.parquet")).count()
    assert topic.select("partition", "offset").distinct().count() == topic.count()


def test_publish_reads_json_arrays(spark):
    work = tempfile.mkdtemp(prefix="cli-publish-")
    archive, out = os.path.join(work, "calls.json"), os.path.join(work, "topic")
    with open(archive, "w") as file:
        json.dump([{"crime_id": "1"}, {"crime_id": "2", "disposition": "CLR"}], file, indent=1)
    assert main(["publish", "--archive", archive, "--archive-format", "json", "--out", out]) == 0
    got = [json.loads(r.value) for r in file_topic(spark, out, streaming=False).collect()]
    assert sorted((m["crime_id"], m["disposition"]) for m in got if m["disposition"]) == [("2", "CLR")]
    assert len(got) == 2


def running(spark, name, table):
    """The named query, once its first batch is written and finished."""
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        done = os.path.isdir(table) and any(os.path.exists(os.path.join(table, d, "_SUCCESS")) for d in os.listdir(table))
        queries = [q for q in spark.streams.active if q.name == name]
        if done and queries and not queries[0].status["isTriggerActive"]:
            return queries[0]
        time.sleep(0.2)
    raise TimeoutError(name)


def started(*args):
    runner = threading.Thread(target=main, args=([*args, "--trigger", "1 second"],), daemon=True)
    runner.start()
    return runner


def test_frames_and_ingest_run_until_stopped(spark, tmp_path):
    topic = str(tmp_path / "topic")
    t = dt.datetime(2026, 3, 7, 9, 0)
    calls = [(0, i, t, call_payload(f"k{i}", t.strftime("%Y-%m-%dT%H:%M:%S"))) for i in range(5)]
    write_batch(topic, 0, [*calls, (0, 9, t, b"broken")])
    for command, name, part, options in (
        ("frames", "frame_counts", "batches", ["--frame", "day", "--frame", "yyyy"]), ("ingest", "topic_ingest", "quarantine", []),
    ):
        table = str(tmp_path / command)
        runner = started(command, "--topic-path", topic, "--checkpoint", str(tmp_path / f"{command}-cp"), "--table", table, *options)
        running(spark, name, os.path.join(table, part)).stop()
        runner.join(timeout=60)
        assert not runner.is_alive()
    counts = current_rows(spark, str(tmp_path / "frames"), ["frame", "label", "original_crime_type_name"])
    assert sorted((r.frame, r.label, r.calls) for r in counts.collect()) == [("day", "2026/03/07", 5), ("yyyy", "2026", 5)]
    assert spark.read.parquet(str(tmp_path / "ingest" / "calls")).count() == 5
    assert [r.tag for r in spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).collect()] == ["malformed"]


def test_count_runs_until_stopped(spark):
    work = tempfile.mkdtemp(prefix="cli-count-")
    topic, table = os.path.join(work, "topic"), os.path.join(work, "counts")
    t = dt.datetime(2026, 3, 7, 9, 0)
    write_batch(topic, 0, [(0, i, t, call_payload(f"k{i}", t.strftime("%Y-%m-%dT%H:%M:%S"))) for i in range(5)])
    lookup = os.path.join(work, "codes.parquet")
    write_lookup(lookup, [("CLR", "Cleared")])
    args = ["count", "--topic-path", topic, "--lookup", lookup, "--checkpoint", os.path.join(work, "cp"), "--table", table, "--trigger", "1 second"]
    args += ["--progress", os.path.join(work, "progress"), "--progress-label", "trial"]
    runner = threading.Thread(target=main, args=(args,), daemon=True)
    runner.start()
    query = running(spark, "enriched_hourly_counts", os.path.join(table, "batches"))
    query.stop()
    runner.join(timeout=60)
    assert not runner.is_alive()
    final = current_rows(spark, table, ["original_crime_type_name", "disposition", "description", "call_date_hour"])
    assert [(r.description, r["count"]) for r in final.collect()] == [("Cleared", 5)]
    reports = spark.read.json(os.path.join(work, "progress")).collect()
    assert {r["config"] for r in reports} == {"trial"}
    assert sum(r["num_input_rows"] for r in reports) == 5
