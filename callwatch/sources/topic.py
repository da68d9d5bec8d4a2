"""The call topic: a Kafka topic, or a folder of envelope Parquet files with
the same seven columns (a topic dump, or the output of ``publish``).

Both readers return the envelope columns (key, value, topic, partition,
offset, timestamp, timestampType), batch or streaming.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.schemas import ENVELOPE_SCHEMA, MESSAGE_KEY

DEFAULT_TOPIC = "dispatch.calls-for-service"

#: How long a stream remembers a message; longer than a replay of the topic takes.
ARRIVAL_DELAY = "1 day"


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str | Mapping[int, int] = "earliest",
    max_offsets_per_trigger: int | None = 10,
    streaming: bool = True,
    extra_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic on Kafka, tolerating lost offsets.

    ``starting_offsets`` is "earliest", "latest" or a map partition -> offset.
    ``max_offsets_per_trigger`` bounds the intake of each micro-batch (None
    for no bound). Needs the spark-sql-kafka package on the classpath.
    """
    import json

    if isinstance(starting_offsets, Mapping):
        start = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        start = starting_offsets
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .option("failOnDataLoss", "false")
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _stream_path(path: str) -> str:
    # A streaming file source needs a folder or a glob. A glob that matches the
    # path alone also covers a single-file dump, and no neighbour of like name.
    path = path.rstrip("/")
    return path if any(ch in path for ch in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def file_topic(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read envelope Parquet files as the topic, batch or streaming.

    ``topic`` subscribes to one topic by name (rows of other topics are
    skipped; the filter reaches the Parquet scan). ``max_files_per_trigger``
    bounds each micro-batch; files are taken oldest first.
    """
    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(_stream_path(path))
    else:
        df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df


def from_offsets(start: str | Mapping[int, int]) -> Column:
    """Predicate keeping messages at or after a start position per partition.

    ``start`` is "earliest" or a map partition -> first offset; a partition
    missing from the map is read in full. Written as a disjunction of simple
    comparisons so that it reaches the Parquet scan as pushed filters.
    """
    if isinstance(start, str):
        if start != "earliest":
            raise ValueError("start must be 'earliest' or a map of partition to offset")
        return F.lit(True)
    if not start:
        return F.lit(True)
    parts = [int(p) for p in start]
    cond = ~F.col("partition").isin(parts)
    for p, o in start.items():
        cond = cond | ((F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o))))
    return cond


def replay(df: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Re-read the topic from chosen starting offsets (or the earliest)."""
    return df.filter(from_offsets(start))


def one_per_message(df: DataFrame, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Remove copies from a stream, remembering each message for ``delay`` after its arrival.

    The watermark follows the time of arrival, not the producer's: messages of a slower
    partition or of an old file are never late. Copies that arrive further apart than the
    delay count twice.
    """
    seen = df.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", delay)
    return seen.dropDuplicatesWithinWatermark(MESSAGE_KEY).drop("seen_at")


def distinct_messages(df: DataFrame, dedup_delay: str = ARRIVAL_DELAY) -> DataFrame:
    """One row per message: rows alike in (topic, partition, offset) are copies.

    Batch: a distinct on the message key (an aggregate with map-side combine;
    the key is unique per message, so it cannot skew). Streaming: the same,
    see ``one_per_message``.
    """
    if df.isStreaming:
        return one_per_message(df, dedup_delay)
    return df.dropDuplicates(MESSAGE_KEY)


def inspect(df: DataFrame) -> DataFrame:
    """Raw messages for reading: key and value as UTF-8 text (invalid bytes
    replaced by U+FFFD), unparsed, with partition, offset and producer time."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )
