"""Batch jobs over the call topic (messages and their envelopes).

Rows alike in (topic, partition, offset) are copies of one message, so the
jobs remove copies with a distinct over the columns they keep."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.payloads import TAG_MALFORMED, extract_fields
from callwatch.operators import messages as M
from callwatch.plans.common import envelopes, messages
from callwatch.schemas import CALL_FIELDS, MESSAGE_KEY
from callwatch.sources.topic import DEFAULT_TOPIC, inspect, replay

TYPE = "original_crime_type_name"


def latest_call_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known values of each call: its newest message wins, nulls included."""
    fields = [TYPE, "disposition", "call_date_time", "address", "common_location"]
    msgs = messages(spark, tables_dir, ["crime_id", *fields])
    return M.latest_per_key(msgs, "crime_id", fields).select("crime_id", *fields, "updated_at", "messages")


def disposition_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose disposition changed across their messages."""
    msgs = messages(spark, tables_dir, ["crime_id", "disposition"])
    return M.value_history(msgs, "crime_id", "disposition").select(
        "crime_id", "messages", "first_disposition", "last_disposition", "changes"
    )


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: messages, late ones, early ones and the worst delay."""
    return M.lateness_profile(messages(spark, tables_dir, ["call_date_time"]))


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of message delay over the whole topic."""
    return M.lateness_quantiles(messages(spark, tables_dir, ["call_date_time"]))


def message_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message tagged ok, empty, malformed or no_event_time."""
    return messages(spark, tables_dir, [], with_tag=True, keep=MESSAGE_KEY)


def triage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per producer hour and tag, over the whole topic (batch)."""
    return M.tag_counts_per_hour(messages(spark, tables_dir, [], with_tag=True))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the 14 typed call fields, with a flag for
    payloads that could not be read cleanly."""
    decoded = messages(spark, tables_dir, CALL_FIELDS, with_tag=True, keep=MESSAGE_KEY)
    return decoded.select(*MESSAGE_KEY, *CALL_FIELDS, (F.col("tag") == TAG_MALFORMED).alias("is_corrupt"))


def json_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call id, disposition and raw event-time text, without a schema."""
    out = extract_fields(envelopes(spark, tables_dir), ["crime_id", "disposition", "call_date_time"], keep=MESSAGE_KEY)
    return out.distinct().withColumnRenamed("call_date_time", "call_date_time_text")


def topic_replay(spark: SparkSession, tables_dir: str, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """The topic re-read from a start offset per partition, or the earliest."""
    return replay(envelopes(spark, tables_dir, topic=DEFAULT_TOPIC), start).distinct()


def topic_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages as text, unparsed."""
    return inspect(envelopes(spark, tables_dir)).distinct()


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once at different offsets."""
    return M.duplicate_payloads(envelopes(spark, tables_dir))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, messages, offset range, gaps, repeats."""
    return M.partition_summary(envelopes(spark, tables_dir))


# Reference SQL (DuckDB) over views named like the tables.

TOPIC_REPLAY_EARLIEST_SQL = "SELECT DISTINCT * FROM topic_messages"

DUPLICATE_PAYLOADS_SQL = """SELECT value, CAST(count(*) AS BIGINT) AS copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages)
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

PARTITION_OFFSET_SUMMARY_SQL = """SELECT topic, partition, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing_offsets,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS repeated_rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_messages GROUP BY topic, partition"""
