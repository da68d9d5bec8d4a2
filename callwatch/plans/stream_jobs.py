"""Streaming jobs over the call topic.

Batches without input, which Spark runs only to advance a watermark, are
skipped wherever the watermark evicts nothing the output depends on: state
of copies is then evicted by the next batch with input instead.

Each job streams the file-backed topic to completion (available-now trigger)
with its own checkpoint and output folders under the session's shared
folder, then returns its final table read back. The same transformations run
unchanged on a Kafka source (``callwatch.sources.topic.kafka_topic``) with a
processing-time trigger; see ``callwatch.cli``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwatch.operators.progress import batch_table
from callwatch.plans.common import envelopes, lookup
from callwatch.schemas import CALL_FIELDS, ENVELOPE_SCHEMA
from callwatch.session import run_dir, use_utc
from callwatch.sources.archive import read_archive_json
from callwatch.sources.progress import read_progress
from callwatch.sources.publish import publish_files
from callwatch.sources.topic import DEFAULT_TOPIC, file_topic
from callwatch.streaming import queries as Q
from callwatch.streaming.progress import ProgressRecorder
from callwatch.streaming.runner import run_available, start
from callwatch.streaming.sinks import BatchTableWriter, SplitBatchWriter, read_batches
from callwatch.streaming.tables import KeyedTable

TYPE = "original_crime_type_name"


def run_update_query(spark: SparkSession, name: str, result: DataFrame, keys: list[str], evicts: bool = False) -> DataFrame:
    """Run an update-mode aggregate to completion, keeping its running values in a
    table by ``keys``, and return the table. ``evicts`` says whether the
    watermark evicts state (then batches without input still run to advance
    it)."""
    folder = run_dir(spark, name)
    table = KeyedTable(os.path.join(folder, "table"), result.schema, keys)
    run_available(result, os.path.join(folder, "checkpoint"), output_mode="update", handler=table, no_data_batches=evicts)
    return table.read(spark)


class LoadedLookup:
    """The code lookup read once for the life of a streaming query (cached,
    released afterwards) instead of at every micro-batch."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.df = lookup(spark, tables_dir).cache()

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


FLAGSHIP_KEYS = [TYPE, "disposition", "description", "call_date_hour"]


def enriched_hourly_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flagship: decoded, enriched messages counted per type, disposition,
    description and event hour; late messages count."""
    env = envelopes(spark, tables_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    with LoadedLookup(spark, tables_dir) as codes:
        result = Q.enriched_hourly_counts(env, codes)
        return run_update_query(spark, "enriched_hourly_counts", result, FLAGSHIP_KEYS)


def run_recorded(spark: SparkSession, result: DataFrame, checkpoint: str, handler: KeyedTable, recorder: ProgressRecorder) -> None:
    """Run a query to completion and wait until the report of each of its batches is written."""
    spark.streams.addListener(recorder)
    try:
        query = start(result, checkpoint, handler=handler, available_now=True, query_name="enriched_hourly_counts", no_data_batches=False)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if query.lastProgress and not recorder.wait_for_batch(query.lastProgress["batchId"]):
            raise TimeoutError("progress events were not all delivered")
    finally:
        spark.streams.removeListener(recorder)


def recorded_progress(spark: SparkSession, tables_dir: str, config: str = "file_topic") -> DataFrame:
    """Run the flagship stream with a progress listener and return the
    recorded reports as the clean per-batch table."""
    folder = run_dir(spark, "recorded_progress")
    recorder = ProgressRecorder(spark, os.path.join(folder, "progress"), config)
    with LoadedLookup(spark, tables_dir) as codes:
        result = Q.enriched_hourly_counts(envelopes(spark, tables_dir, streaming=True), codes)
        table = KeyedTable(os.path.join(folder, "table"), result.schema, FLAGSHIP_KEYS)
        run_recorded(spark, result, os.path.join(folder, "checkpoint"), table, recorder)
    return batch_table(read_progress(spark, os.path.join(folder, "progress", "*.json"), fmt="json"))


def stream_late_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts that drop messages later than the watermark and evict
    finished hours."""
    env = envelopes(spark, tables_dir, streaming=True)
    keys = ["window_start", "window_end", "call_date_hour", TYPE, "disposition", "description"]
    with LoadedLookup(spark, tables_dir) as codes:
        result = Q.late_dropped_hourly_counts(env, codes)
        return run_update_query(spark, "stream_late_dropped", result, keys, evicts=True)


def stream_tumbling(spark: SparkSession, tables_dir: str, size_seconds: int = 3600) -> DataFrame:
    """Calls of each type per fixed event-time window."""
    result = Q.type_window_counts(envelopes(spark, tables_dir, streaming=True), size_seconds)
    return run_update_query(spark, "stream_tumbling", result, ["window_start", "window_end", TYPE])


def stream_sliding(spark: SparkSession, tables_dir: str, size_seconds: int = 3600, slide_seconds: int = 900) -> DataFrame:
    """Calls of each type per overlapping event-time window."""
    result = Q.type_window_counts(envelopes(spark, tables_dir, streaming=True), size_seconds, slide_seconds)
    return run_update_query(spark, "stream_sliding", result, ["window_start", "window_end", TYPE])


def stream_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per event-hour label."""
    result = Q.hour_label_counts(envelopes(spark, tables_dir, streaming=True))
    return run_update_query(spark, "stream_call_volume", result, ["call_date_hour"])


def triage_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per producer hour and triage tag."""
    result = Q.triage_per_hour(envelopes(spark, tables_dir, streaming=True))
    return run_update_query(spark, "triage_hourly", result, ["hour_start", "tag"])


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its description, appended once to a Parquet
    folder (exactly-once file sink); returns the folder's rows."""
    folder = run_dir(spark, "stream_append")
    out = os.path.join(folder, "rows")
    with LoadedLookup(spark, tables_dir) as codes:
        result = Q.enriched_calls(envelopes(spark, tables_dir, streaming=True), codes)
        run_available(
            result, os.path.join(folder, "checkpoint"), output_mode="append", sink_format="parquet", path=out, no_data_batches=False
        )
    return spark.read.schema(result.schema).parquet(out)


def batch_handler_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message delivered to a per-batch handler that writes it once."""
    folder = run_dir(spark, "batch_handler_delivery")
    table = os.path.join(folder, "delivered")
    env = envelopes(spark, tables_dir, streaming=True)
    result = Q.decoded(env, [], keep=["topic", "partition", "offset", "value"])
    run_available(
        result, os.path.join(folder, "checkpoint"), output_mode="append", handler=BatchTableWriter(table), no_data_batches=False
    )
    return read_batches(spark, table, result.schema).select("topic", "partition", "offset", "value", "batch_id")


def topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages appended to a typed call table, the rest quarantined
    with their tag; returns the call table."""
    folder = run_dir(spark, "topic_ingest")
    calls_path, quarantine_path = os.path.join(folder, "calls"), os.path.join(folder, "quarantine")
    result = Q.typed_messages(envelopes(spark, tables_dir, streaming=True))
    accepted = ["topic", "partition", "offset", "timestamp", *CALL_FIELDS]
    rejected = ["tag", *ENVELOPE_SCHEMA.names]
    writer = SplitBatchWriter(calls_path, quarantine_path, F.col("tag") == "ok", accepted, rejected)
    run_available(result, os.path.join(folder, "checkpoint"), output_mode="append", handler=writer, no_data_batches=False)
    schema = T.StructType([result.schema[c] for c in accepted])
    return read_batches(spark, calls_path, schema).select(*accepted)


def current_calls_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call updates upserted per batch into a current-calls table keyed by
    crime_id, where an older message never replaces a newer one; returns the table."""
    folder = run_dir(spark, "current_calls_upsert")
    env = envelopes(spark, tables_dir, streaming=True)
    result = Q.decoded(env, ["crime_id", TYPE, "disposition", "call_date_time"], keep=["partition", "offset", "timestamp"], dedup=False)
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ["crime_id", TYPE, "disposition", "description"]]
        + [
            T.StructField("call_date_time", T.TimestampType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    )
    with LoadedLookup(spark, tables_dir) as codes:
        table = KeyedTable(
            os.path.join(folder, "current_calls"), schema, ["crime_id"], ["updated_at", "partition", "offset"],
            transform=lambda batch, _id: Q.newest_per_call(batch, codes),
        )
        run_available(result, os.path.join(folder, "checkpoint"), output_mode="append", handler=table, no_data_batches=False)
    return table.read(spark)


def live_frame_counts(spark: SparkSession, tables_dir: str, frames: Mapping[str, str] = Q.FRAMES) -> DataFrame:
    """Which call types occurred in each time frame, and how many calls in all, counted as messages arrive."""
    result = Q.frame_counts(envelopes(spark, tables_dir, streaming=True), frames)
    return Q.with_frame_totals(run_update_query(spark, "live_frame_counts", result, ["frame", "label", TYPE]))


def counts_from_archive_files(spark: SparkSession, archive_files: str, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From historical call files to hourly counts: publish each call of JSON-array files as a message,
    stream the messages, attach disposition descriptions and count.

    Returns the counts per type, disposition, description and hour, and one progress report per batch."""
    use_utc(spark)
    folder = run_dir(spark, "archive_to_counts")
    topic = os.path.join(folder, "topic")
    publish_files(read_archive_json(spark, archive_files), topic, DEFAULT_TOPIC)
    # Each call was published once, so no message has copies.
    result = Q.enriched_hourly_counts(file_topic(spark, topic), codes, dedup=False)
    table = KeyedTable(os.path.join(folder, "table"), result.schema, FLAGSHIP_KEYS)
    progress = os.path.join(folder, "progress")
    run_recorded(spark, result, os.path.join(folder, "checkpoint"), table, ProgressRecorder(spark, progress, "archive"))
    return table.read(spark), read_progress(spark, os.path.join(progress, "*.json"), fmt="json")
