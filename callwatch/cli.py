"""Command line: run the long-lived streaming jobs and the publisher.

    python -m callwatch count --kafka host:9092 --lookup radio_code.json \\
        --checkpoint s3://bucket/cw/checkpoints/counts --table s3://bucket/cw/counts
    python -m callwatch frames --kafka host:9092 --frame day --frame yyyy \\
        --checkpoint s3://bucket/cw/checkpoints/frames --table s3://bucket/cw/frames
    python -m callwatch ingest --kafka host:9092 --checkpoint s3://bucket/cw/checkpoints/calls --table s3://bucket/cw/calls
    python -m callwatch follow --topic-path s3://bucket/topic --checkpoint s3://bucket/cw/checkpoints/new --table s3://bucket/cw/new
    python -m callwatch publish --archive calls.parquet --kafka host:9092

``count`` counts calls per type, disposition and hour, ``frames`` per type in chosen time
frames; both keep their table current with every batch. ``ingest`` adds typed calls to a
table and sets unusable messages aside; ``follow`` keeps the messages that arrive after its first
start. All run until the query is stopped; started again with the same checkpoint they
resume there and take no message twice.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.schemas import CALL_FIELDS, ENVELOPE_SCHEMA
from callwatch.session import use_utc
from callwatch.sources.lookup import read_lookup
from callwatch.sources.topic import DEFAULT_TOPIC, file_topic, kafka_topic
from callwatch.streaming import queries as Q
from callwatch.streaming.follow import follow as follow_files
from callwatch.streaming.progress import ProgressRecorder
from callwatch.streaming.runner import start
from callwatch.streaming.sinks import BatchTableWriter, SplitBatchWriter
from callwatch.streaming.tables import KeyedTable


def _source(spark: SparkSession, args: argparse.Namespace):
    if args.kafka:
        return kafka_topic(spark, args.kafka, args.topic, args.starting_offsets, args.max_offsets_per_trigger or None)
    return file_topic(spark, args.topic_path, topic=args.topic, max_files_per_trigger=args.max_files_per_trigger)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _set_state(spark: SparkSession, args: argparse.Namespace) -> None:
    # Both settings are recorded in the checkpoint at the first start; a
    # restart keeps the original values.
    if args.state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))


def _run(spark: SparkSession, args: argparse.Namespace, result: DataFrame, handler: Callable | None, output_mode: str = "update") -> None:
    """Run a query until it is stopped, recording its progress if asked for."""
    recorder = ProgressRecorder(spark, args.progress, args.progress_label) if args.progress else None
    if recorder:
        spark.streams.addListener(recorder)
    query = start(
        result,
        args.checkpoint,
        output_mode=output_mode,
        handler=handler,
        sink_format=None if handler else "console",
        processing_time=args.trigger,
        query_name=args.name,
        options=None if handler else {"truncate": "false"},
    )
    try:
        query.awaitTermination()
    finally:
        if recorder:
            if query.lastProgress:
                recorder.wait_for_batch(query.lastProgress["batchId"])
            spark.streams.removeListener(recorder)


def count(spark: SparkSession, args: argparse.Namespace) -> None:
    _set_state(spark, args)
    lookup = read_lookup(spark, args.lookup).cache()
    env = _source(spark, args)
    if args.late == "drop":
        result = Q.late_dropped_hourly_counts(env, lookup, args.watermark)
    else:
        # A Kafka (topic, partition, offset) is never stored twice, so only a
        # file-backed topic needs its copies removed.
        result = Q.enriched_hourly_counts(env, lookup, args.watermark, dedup=not args.kafka)
    keys = [c for c in result.columns if c != "count"]
    _run(spark, args, result, KeyedTable(args.table, result.schema, keys) if args.table else None)


def frames(spark: SparkSession, args: argparse.Namespace) -> None:
    _set_state(spark, args)
    chosen = {f: Q.FRAMES.get(f, f) for f in args.frame or Q.FRAMES}
    result = Q.frame_counts(_source(spark, args), chosen, args.watermark, dedup=not args.kafka)
    _run(spark, args, result, KeyedTable(args.table, result.schema, ["frame", "label", Q.TYPE]) if args.table else None)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = [f"{args.table.rstrip('/')}/{part}" for part in ("calls", "quarantine")]
    accepted, rejected = [*Q.POSITION, *CALL_FIELDS], ["tag", *ENVELOPE_SCHEMA.names]
    writer = SplitBatchWriter(*tables, F.col("tag") == "ok", accepted, rejected)
    _run(spark, args, Q.typed_messages(_source(spark, args)), writer, "append")


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    handler = BatchTableWriter(args.table)
    if args.kafka:
        args.starting_offsets = "latest"  # Kafka's checkpoint keeps the first position.
        _run(spark, args, _source(spark, args), handler, "append")
    else:
        follow_files(spark, args.topic_path, args.checkpoint, handler, args.topic, args.trigger, query_name=args.name).awaitTermination()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    from callwatch.sources.archive import read_archive, read_archive_json
    from callwatch.sources.publish import publish_files, publish_kafka

    archive = (read_archive_json if args.archive_format == "json" else read_archive)(spark, args.archive)
    if args.kafka:
        publish_kafka(archive, args.kafka, args.topic)
    else:
        publish_files(archive, args.out, args.topic)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="callwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    jobs = {
        "count": (count, "stream the enriched hourly call counts", "enriched_hourly_counts"),
        "frames": (frames, "stream the counts of call types per time frame", "frame_counts"),
        "ingest": (ingest, "stream calls into a typed table, unusable messages into another", "topic_ingest"),
        "follow": (follow, "keep every message that arrives after the first start", "follow_topic"),
    }
    for name, (_, text, query) in jobs.items():
        c = sub.add_parser(name, help=text)
        c.add_argument("--kafka", help="bootstrap servers; omit to read --topic-path")
        c.add_argument("--topic-path", help="folder of envelope Parquet files")
        c.add_argument("--topic", default=DEFAULT_TOPIC)
        c.add_argument("--starting-offsets", default="earliest")
        c.add_argument("--max-offsets-per-trigger", type=int, default=10)
        c.add_argument("--max-files-per-trigger", type=int, default=None)
        c.add_argument("--checkpoint", required=True)
        c.add_argument("--table", required=name in ("ingest", "follow"), help="folder of the table; counts without one are printed to the console")
        c.add_argument("--progress", help="folder for one JSON progress record per batch")
        c.add_argument("--progress-label", default="default", help="name of the settings under test, kept in every record")
        c.add_argument("--trigger", default="10 seconds")
        c.add_argument("--name", default=query)
        if name in ("count", "frames"):
            c.add_argument("--watermark", default="60 minutes")
            c.add_argument("--state-store", choices=["default", "rocksdb"], default="default", help="rocksdb keeps large state off the heap")
            c.add_argument("--state-partitions", type=int, default=None, help="partitions of the streaming state (fixed at first start)")
        if name == "count":
            c.add_argument("--lookup", required=True)
            c.add_argument("--late", choices=["keep", "drop"], default="keep")
        if name == "frames":
            c.add_argument("--frame", action="append", help=f"{', '.join(Q.FRAMES)} or a date-time pattern; may be repeated")
    p = sub.add_parser("publish", help="publish the archive as one message per call")
    p.add_argument("--archive", required=True)
    p.add_argument("--archive-format", choices=["parquet", "json"], default="parquet", help="json: files that each hold one array of calls")
    p.add_argument("--kafka")
    p.add_argument("--out", help="folder for a file-backed topic when --kafka is not given")
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"callwatch-{args.command}").getOrCreate()
    use_utc(spark)
    (publish if args.command == "publish" else jobs[args.command][0])(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
