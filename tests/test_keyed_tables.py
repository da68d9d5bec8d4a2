"""Tables kept current by a stream: merges, batches that run again, merges cut off, and reads between batches."""

import datetime as dt
import os

from callwatch.sources.topic import file_topic
from callwatch.streaming import queries as Q
from callwatch.streaming.runner import run_available
from callwatch.streaming.tables import KeyedTable, current_rows
from tests.streamfiles import call_payload, write_batch


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n long")


def table(spark, path, **options):
    return KeyedTable(str(path), batch(spark, ("k", 1)).schema, ["key"], **options)


def rows(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_running_values_over_many_merges(spark, tmp_path):
    counts = table(spark, tmp_path, merge_every=2)
    assert rows(counts.read(spark)) == []
    want = {}
    for i in range(11):
        changed = {f"k{i % 4}": i, None: i} if i % 3 else {f"k{i % 4}": i}
        counts(batch(spark, *changed.items()), i)
        want |= changed
        assert rows(counts.read(spark)) == sorted(want.items(), key=str)
    # Folders are used in turns: storage follows the table, not its history.
    assert len(os.listdir(tmp_path / "batches")) == 4 and len(os.listdir(tmp_path / "states")) == 3
    assert rows(current_rows(spark, str(tmp_path), ["key"])) == sorted(want.items(), key=str)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    counts = table(spark, tmp_path, merge_every=2)
    for i in (0, 0, 1, 1, 2, 2):
        counts(batch(spark, ("a", i), (f"b{i}", i)), i)
        assert rows(counts.read(spark)) == [("a", i), *((f"b{k}", k) for k in range(i + 1))]


def test_a_merge_cut_off_is_not_seen_and_done_again(spark, tmp_path):
    counts = table(spark, tmp_path, merge_every=2)
    for i in range(3):
        counts(batch(spark, ("a", i), (f"b{i}", i)), i)
    # The next merge breaks off after half of its state is written: made up from a part of the rows.
    cut_off = table(spark, tmp_path, merge_every=100)
    cut_off.merge_every = 2
    cut_off._merge = lambda *_: batch(spark, ("a", -1)).selectExpr("*", "3L AS batch_id").write.mode("overwrite").parquet(cut_off._state_path(1))
    cut_off(batch(spark, ("a", 3)), 3)
    want = [("a", 3), ("b0", 0), ("b1", 1), ("b2", 2)]
    assert rows(counts.read(spark)) == want
    counts(batch(spark, ("a", 3)), 3)
    assert rows(counts.read(spark)) == want


def test_an_older_message_never_replaces_a_newer_one(spark, tmp_path):
    newest = table(spark, tmp_path, order=["n"], merge_every=2)
    for i, n in enumerate((5, 9, 7, 1, 8)):
        newest(batch(spark, ("a", n)), i)
    assert rows(newest.read(spark)) == [("a", 9)]


def test_frame_counts_over_files_late_messages_and_a_restart(spark, tmp_path):
    topic = str(tmp_path / "topic")
    days = [dt.datetime(2026, 3, 1, 23), dt.datetime(2026, 3, 2, 0), dt.datetime(2026, 4, 1, 5), dt.datetime(2026, 3, 1, 23)]

    def message(i, day, kind):
        return (0, i, day, call_payload(f"c{i}", day.strftime("%Y-%m-%dT%H:%M:%S"), kind))

    def run():
        result = Q.frame_counts(file_topic(spark, topic, max_files_per_trigger=1))
        counts = KeyedTable(str(tmp_path / "table"), result.schema, ["frame", "label", Q.TYPE], merge_every=2)
        run_available(result, str(tmp_path / "checkpoint"), handler=counts, no_data_batches=False)
        return {tuple(r)[:3]: tuple(r)[3:] for r in Q.with_frame_totals(counts.read(spark)).collect()}

    for i, day in enumerate(days[:3]):
        write_batch(topic, i, [message(i, day, "Fire"), (1, i, day, b"{}")])
    assert run()["month", "2026/03", "Fire"] == (2, 2)
    # A month late, next to a copy of an earlier message.
    write_batch(topic, 3, [message(3, days[3], None), message(0, days[0], "Fire")])
    found = run()
    assert found["hour", "2026/03/01 23", "Fire"] == (1, 2) and found["hour", "2026/03/01 23", None] == (1, 2)
    assert found["day", "2026/03/02", "Fire"] == (1, 1) and found["month", "2026/03", "Fire"] == (2, 3)
    assert {frame: sum(calls for (f, *_), (calls, _) in found.items() if f == frame) for frame in Q.FRAMES} == dict.fromkeys(Q.FRAMES, 4)
