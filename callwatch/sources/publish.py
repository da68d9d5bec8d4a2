"""Publishing call records as messages on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.payloads import encode_calls
from callwatch.schemas import CALL_FIELDS


def to_messages(df: DataFrame, topic: str, fields: list[str] | None = None) -> DataFrame:
    """One unkeyed message per row: key null, value the row as UTF-8 JSON
    with every field (JSON null where null), topic the given name."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        encode_calls(df, fields or CALL_FIELDS).alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write every row once to Kafka (needs the spark-sql-kafka package)."""
    (
        to_messages(df, topic)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_files(df: DataFrame, path: str, topic: str) -> None:
    """Write every row once as envelope Parquet under ``path``, a file-backed
    topic that ``file_topic`` can read back, batch or streaming.

    Each Spark partition plays a topic partition; offsets count rows within
    it, and the producer time is the job's start time. Spark's commit
    protocol makes retried tasks write their rows once.
    """
    msgs = to_messages(df, topic)
    (
        msgs.select(
            "key",
            "value",
            "topic",
            F.spark_partition_id().alias("partition"),
            (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).write.parquet(path)
    )
