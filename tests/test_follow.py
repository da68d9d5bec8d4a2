"""A consumer that starts at the end of a topic of files."""

import datetime as dt

import pytest

from callwatch.streaming.follow import follow
from callwatch.streaming.sinks import BatchTableWriter
from tests.streamfiles import write_batch

T = dt.datetime(2026, 3, 1)
#: Made-up values, null, empty and broken ones among them.
SLICES = [
    [(0, 0, T, b"a"), (0, 1, T, b"b"), (1, 0, T, b"c")],
    [(0, 2, T, None), (1, 1, T, b""), (1, 1, T, b""), (2, 0, T, b"\xff")],
    [(0, 3, T, b"d"), (1, 5, T, b"d")],
]


def consume(spark, folder, arriving=None):
    """Start the consumer, let a file arrive while it runs, and stop it when all is delivered."""
    query = follow(spark, f"{folder}/topic", f"{folder}/consumer", BatchTableWriter(f"{folder}/table"), processing_time="1 second")
    try:
        if arriving:
            write_batch(f"{folder}/topic", *arriving)
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize("empty_first", [False, True])
def test_delivers_what_arrives_after_the_first_start(spark, tmp_path, empty_first):
    slices = [[], *SLICES[1:]] if empty_first else SLICES
    write_batch(f"{tmp_path}/topic", 0, slices[0])
    consume(spark, tmp_path, (1, slices[1]))
    write_batch(f"{tmp_path}/topic", 2, slices[2])
    consume(spark, tmp_path)
    consume(spark, tmp_path)
    found = spark.read.parquet(f"{tmp_path}/table").select("partition", "offset", "value").collect()
    want = {(p, o): v for rows in slices[1:] for p, o, _, v in rows}
    assert len(found) == len(want)
    assert {(r["partition"], r["offset"]): None if r["value"] is None else bytes(r["value"]) for r in found} == want
