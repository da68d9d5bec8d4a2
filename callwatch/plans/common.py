"""Inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callwatch.functions.payloads import decode_calls
from callwatch.schemas import MESSAGE_KEY
from callwatch.session import table_path, use_utc
from callwatch.sources.archive import read_archive, with_event_time
from callwatch.sources.lookup import read_lookup
from callwatch.sources.progress import read_progress
from callwatch.sources.topic import distinct_messages, file_topic

# The archive's reporting span: 30 days (720 hourly buckets) of March 2026.
SPAN_ORIGIN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SPAN_DAYS = 30
SPAN_HOURS = 720
HOUR_SECONDS = 3600

ENVELOPE_POSITION = ["topic", "partition", "offset", "timestamp"]


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows as text plus the parsed ``event_time``."""
    use_utc(spark)
    return with_event_time(read_archive(spark, table_path(tables_dir, "call_archive")))


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lookup(spark, table_path(tables_dir, "radio_codes"))


def envelopes(
    spark: SparkSession, tables_dir: str, streaming: bool = False, max_files_per_trigger: int | None = None, topic: str | None = None
) -> DataFrame:
    use_utc(spark)
    return file_topic(spark, table_path(tables_dir, "topic_messages"), topic=topic, streaming=streaming, max_files_per_trigger=max_files_per_trigger)


def messages(
    spark: SparkSession,
    tables_dir: str,
    fields: list[str],
    with_tag: bool = False,
    keep: list[str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """One row per message (copies removed) with the envelope position and
    the decoded ``fields``. Rows alike in (topic, partition, offset) are
    promised to be copies of one message."""
    keep = list(keep if keep is not None else ENVELOPE_POSITION)
    env = envelopes(spark, tables_dir, streaming=streaming)
    if streaming:
        return decode_calls(distinct_messages(env), fields=fields, keep=keep, with_tag=with_tag)
    # Copies of a message are identical rows, so a distinct over the decoded
    # projection removes them: a hash aggregate that shuffles only the needed
    # fields, not the payload.
    decoded = decode_calls(env, fields=fields, keep=list(dict.fromkeys(MESSAGE_KEY + keep)), with_tag=with_tag)
    return decoded.distinct().select(*keep, *fields, *(["tag"] if with_tag else []))


def progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_progress(spark, table_path(tables_dir, "progress_reports"))
