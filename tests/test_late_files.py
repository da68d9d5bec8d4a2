"""Streams over a topic whose files hold one partition after another: nothing is too late."""

import datetime as dt

from callwatch.sources.topic import distinct_messages, file_topic
from callwatch.streaming.queries import decoded
from callwatch.streaming.runner import run_available
from callwatch.streaming.sinks import BatchTableWriter
from tests.streamfiles import call_payload, write_batch

DAY = dt.datetime(2026, 3, 4)


def _messages(partition, first, hours):
    return [
        (partition, first + i, DAY + dt.timedelta(hours=h), call_payload(f"{partition}{first + i}", "2026-03-04T10:00:00.000"))
        for i, h in enumerate(hours)
    ]


def _stream(spark, topic, folder):
    source = file_topic(spark, topic, streaming=True, max_files_per_trigger=1)
    result = decoded(source, ["crime_id"], keep=["partition", "offset"])
    run_available(result, f"{folder}/checkpoint", output_mode="append", handler=BatchTableWriter(f"{folder}/table"), no_data_batches=False)


def test_messages_of_a_slower_partition_arrive_once_over_a_restart(spark, tmp_path):
    topic = str(tmp_path / "topic")
    files = [_messages(0, 0, [0, 10, 20]), _messages(0, 3, [30, 40]), _messages(1, 0, [0, 1, 2]), _messages(1, 3, [3, 40])]
    for i, rows in enumerate(files[:2]):
        write_batch(topic, i, rows)
    write_batch(str(tmp_path / "topic_old"), 0, _messages(7, 0, [0]))
    _stream(spark, topic, tmp_path)
    for i, rows in enumerate([*files[2:], files[0]], 2):
        write_batch(topic, i, rows)
    _stream(spark, topic, tmp_path)
    got = [(r["partition"], r["offset"]) for r in spark.read.parquet(str(tmp_path / "table")).select("partition", "offset").collect()]
    assert sorted(got) == sorted((m[0], m[1]) for rows in files for m in rows)


def test_distinct_messages_in_batch(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_batch(topic, 0, _messages(0, 0, [0, 1]) * 2)
    assert distinct_messages(file_topic(spark, topic, streaming=False)).count() == 2
