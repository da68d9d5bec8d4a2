"""Starting streaming queries with a checkpoint, a trigger and a sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "update",
    handler: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    path: str | None = None,
    processing_time: str | None = "10 seconds",
    available_now: bool = False,
    query_name: str | None = None,
    options: dict | None = None,
    no_data_batches: bool = True,
) -> StreamingQuery:
    """Start a streaming query.

    Give either ``handler`` (foreachBatch, called once per micro-batch with
    its batch id) or ``sink_format`` (e.g. "parquet" with ``path`` for an
    exactly-once file sink, "console", "memory"). ``checkpoint`` is required
    and must be a folder of this query alone: it holds the source offsets
    and the state, and a restart resumes from it. ``available_now`` processes
    what is available, in as many batches as the source limits allow, then
    stops; otherwise a batch starts every ``processing_time``.
    ``no_data_batches=False`` skips the batches Spark runs without input
    only to advance the watermark; they are useless when no state is evicted
    by event time (groups keyed on a label).
    """
    if not checkpoint:
        raise ValueError("every streaming query needs its own checkpoint folder")
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(sink_format or "console")
        if path:
            writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if no_data_batches:
        return writer.start()
    # The setting is read when the query starts; the query keeps its own copy.
    conf = df.sparkSession.conf
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = conf.get(key, None)
    conf.set(key, "false")
    try:
        return writer.start()
    finally:
        if previous is None:
            conf.unset(key)
        else:
            conf.set(key, previous)


def run_available(df: DataFrame, checkpoint: str, **kwargs) -> None:
    """Process everything available now, then return (raises if the query
    failed)."""
    query = start(df, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
