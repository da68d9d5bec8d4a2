"""Micro-batch behaviour: late data kept or dropped, restarts that resume
from the checkpoint, and sinks that stay unchanged when a batch runs again."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from callwatch.sources.lookup import read_lookup
from callwatch.sources.topic import file_topic
from callwatch.streaming import queries as Q
from callwatch.streaming.runner import run_available
from callwatch.streaming.sinks import BatchTableWriter, latest_rows, read_batches
from tests.streamfiles import call_payload, write_batch, write_lookup

DAY = dt.datetime(2026, 3, 2)


def _at(h, m):
    return DAY + dt.timedelta(hours=h, minutes=m)


def _iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S.000")


# Event times per micro-batch: batch 3 carries one message more than an hour
# late (10:20 after 13:10 was seen) next to an on-time one.
LATE_BATCHES = [[(10, 5), (10, 50)], [(13, 0)], [(13, 10)], [(10, 20), (12, 30)], [(16, 0)]]


def _late_topic(folder):
    offset = 0
    for i, batch in enumerate(LATE_BATCHES):
        msgs = []
        for h, m in batch:
            t = _at(h, m)
            msgs.append((0, offset, t + dt.timedelta(hours=4), call_payload(f"c{offset}", _iso(t))))
            offset += 1
        write_batch(folder, i, msgs)


def _run_counts(spark, topic_dir, lookup, build, keys, workdir):
    env = file_topic(spark, topic_dir, streaming=True, max_files_per_trigger=1)
    result = build(env, lookup)
    table = os.path.join(workdir, "updates")
    run_available(result, os.path.join(workdir, "checkpoint"), handler=BatchTableWriter(table))
    return latest_rows(read_batches(spark, table, result.schema), keys)


def test_label_key_keeps_late_rows_and_window_key_drops_them(spark):
    work = tempfile.mkdtemp(prefix="late-")
    topic = os.path.join(work, "topic")
    _late_topic(topic)
    write_lookup(os.path.join(work, "codes.parquet"), [("CLR", "Cleared")])
    lookup = read_lookup(spark, os.path.join(work, "codes.parquet"))

    keep = _run_counts(spark, topic, lookup, Q.enriched_hourly_counts, ["original_crime_type_name", "disposition", "description", "call_date_hour"], os.path.join(work, "keep"))
    assert {r.call_date_hour[-2:]: r["count"] for r in keep.collect()} == {"10": 3, "12": 1, "13": 2, "16": 1}

    keys = ["window_start", "window_end", "call_date_hour", "original_crime_type_name", "disposition", "description"]
    drop = _run_counts(spark, topic, lookup, Q.late_dropped_hourly_counts, keys, os.path.join(work, "drop"))
    assert {r.call_date_hour[-2:]: r["count"] for r in drop.collect()} == {"10": 2, "12": 1, "13": 2, "16": 1}


def test_restart_resumes_and_counts_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="restart-")
    topic = os.path.join(work, "topic")
    write_lookup(os.path.join(work, "codes.parquet"), [("CLR", "Cleared"), ("RPT", "Report taken")])
    lookup = read_lookup(spark, os.path.join(work, "codes.parquet"))
    t0 = dt.datetime(2026, 3, 3, 8, 0)
    first = [(0, i, t0 + dt.timedelta(minutes=i), call_payload(f"a{i}", _iso(t0 + dt.timedelta(minutes=i)), disposition="CLR")) for i in range(6)]
    # A copy of an earlier message (same partition and offset) arrives again.
    second = [(1, i, t0 + dt.timedelta(minutes=30 + i), call_payload(f"b{i}", _iso(t0 + dt.timedelta(minutes=30 + i)), disposition="RPT")) for i in range(4)]
    second.append(first[2])
    write_batch(topic, 0, first[:3])
    write_batch(topic, 1, first[3:])
    keys = ["original_crime_type_name", "disposition", "description", "call_date_hour"]
    run1 = _run_counts(spark, topic, lookup, Q.enriched_hourly_counts, keys, work)
    assert {r.disposition: r["count"] for r in run1.collect()} == {"CLR": 6}
    write_batch(topic, 2, second)
    run2 = _run_counts(spark, topic, lookup, Q.enriched_hourly_counts, keys, work)
    assert {r.disposition: r["count"] for r in run2.collect()} == {"CLR": 6, "RPT": 4}


def test_replayed_batch_replaces_its_own_output(spark):
    work = tempfile.mkdtemp(prefix="replay-")
    table = os.path.join(work, "t")
    writer = BatchTableWriter(table)
    batch = spark.createDataFrame([("k1", 1), ("k2", 2)], "key string, n long")
    writer(batch, 0)
    writer(spark.createDataFrame([("k1", 5)], "key string, n long"), 1)
    writer(spark.createDataFrame([("k1", 5)], "key string, n long"), 1)
    rows = read_batches(spark, table, batch.schema)
    assert sorted((r.key, r.n, r.batch_id) for r in rows.collect()) == [("k1", 1, 0), ("k1", 5, 1), ("k2", 2, 0)]
    assert sorted(tuple(r) for r in latest_rows(rows, ["key"]).collect()) == [("k1", 5), ("k2", 2)]


def test_upsert_keeps_newest_message_whatever_the_batch_order(spark):
    work = tempfile.mkdtemp(prefix="upsert-")
    write_lookup(os.path.join(work, "codes.parquet"), [("CLR", "Cleared"), ("INF", "Information only"), ("INF", "Information given")])
    lookup = read_lookup(spark, os.path.join(work, "codes.parquet"))
    t = dt.datetime(2026, 3, 4, 9, 0)
    newer = spark.createDataFrame(
        [("c1", "Fire", "INF", t, 0, 9, t + dt.timedelta(minutes=5))],
        "crime_id string, original_crime_type_name string, disposition string, call_date_time timestamp, partition int, offset long, timestamp timestamp",
    )
    older = spark.createDataFrame(
        [("c1", "Fire", "CLR", t, 0, 3, t + dt.timedelta(minutes=1)), ("c2", "Theft", "CLR", t, 1, 4, t)],
        newer.schema,
    )
    table = os.path.join(work, "current")
    writer = BatchTableWriter(table, transform=lambda b, _i: Q.newest_per_call(b, lookup))
    writer(newer, 0)
    writer(older, 1)
    schema = Q.newest_per_call(newer, lookup).schema
    current = latest_rows(read_batches(spark, table, schema), ["crime_id"], order=["updated_at", "partition", "offset"])
    got = {r.crime_id: (r.disposition, r.description, r.offset) for r in current.collect()}
    # INF has two descriptions, so none is given.
    assert got == {"c1": ("INF", None, 9), "c2": ("CLR", "Cleared", 4)}


def test_sliding_counts_each_message_size_over_slide_times(spark):
    work = tempfile.mkdtemp(prefix="slide-")
    topic = os.path.join(work, "topic")
    t = dt.datetime(2026, 3, 5, 7, 7)
    write_batch(topic, 0, [(0, i, t, call_payload(f"s{i}", _iso(t + dt.timedelta(minutes=13 * i)))) for i in range(5)])
    env = file_topic(spark, topic, streaming=False)
    counts = Q.type_window_counts(env, 3600, 900)
    assert counts.agg(F.sum("count")).first()[0] == 5 * 4
