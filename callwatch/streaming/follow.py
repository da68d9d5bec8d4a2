"""A consumer that begins at the end of a file-backed topic.

Kafka keeps the first position of a stream in its checkpoint. A topic of files has no such
position, so it is written beside the checkpoint when the consumer first starts, and read
there at every later start.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callwatch.sources.topic import distinct_messages, file_topic
from callwatch.streaming.runner import start

Position = dict[tuple[str, int], int]
_SCHEMA = "topic string, partition int, last bigint"


def end_position(envelopes: DataFrame) -> Position:
    """The last offset of every partition: one row per partition, however many messages."""
    rows = envelopes.groupBy("topic", "partition").agg(F.max("offset").alias("last")).collect()
    return {(r["topic"], r["partition"]): r["last"] for r in rows}


def after(position: Position) -> Column:
    """Whether a message lies behind a position. Partitions that it doesn't name are new: all their messages do."""
    known = [((F.col("topic") == t) & (F.col("partition") == p), last) for (t, p), last in position.items()]
    passed = (here & (F.col("offset") <= last) for here, last in known)
    return ~reduce(lambda a, b: a | b, passed, F.lit(False))


def first_position(spark: SparkSession, folder: str, envelopes: DataFrame) -> Position:
    """The position stored in ``folder``; where there is none, the topic's present end, which is stored."""
    try:
        rows = spark.read.schema(_SCHEMA).parquet(folder).collect()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        rows = []
    if not rows:
        position = end_position(envelopes)
        # A row of nulls stands for an empty topic and tells a finished table from a broken-off one.
        rows = [(None, None, None), *((t, p, last) for (t, p), last in position.items())]
        spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
        return position
    return {(r["topic"], r["partition"]): r["last"] for r in rows if r["topic"] is not None}


def follow(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    topic: str | None = None,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    query_name: str = "follow_topic",
) -> StreamingQuery:
    """Hand every message that arrives from now on to ``handler``, once, until the query is stopped.

    Started again with the same ``checkpoint``, it goes on where it stopped. Messages are
    whole envelopes with their unchanged value; null, empty and broken ones come too."""
    stored = first_position(spark, os.path.join(checkpoint, "first-position"), file_topic(spark, path, topic, streaming=False))
    messages = file_topic(spark, path, topic, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return start(
        distinct_messages(messages.where(after(stored))), os.path.join(checkpoint, "stream"), output_mode="append", handler=handler,
        processing_time=processing_time, available_now=available_now, query_name=query_name, no_data_batches=False,
    )
