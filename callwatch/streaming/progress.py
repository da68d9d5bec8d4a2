"""Recording streaming progress as JSON lines readable with PROGRESS_SCHEMA."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

_DURATIONS = ["addBatch", "getBatch", "latestOffset", "queryPlanning", "triggerExecution", "walCommit"]


def _snake(name: str) -> str:
    return "".join("_" + c.lower() if c.isupper() else c for c in name)


def progress_record(progress: dict, config: str) -> dict:
    """One progress record (Spark's JSON progress) in the table's layout."""
    durations = progress.get("durationMs") or {}
    return {
        "query_id": progress.get("id"),
        "run_id": progress.get("runId"),
        "name": progress.get("name"),
        "config": config,
        "batch_id": progress.get("batchId"),
        "timestamp": progress.get("timestamp"),
        "num_input_rows": progress.get("numInputRows"),
        "input_rows_per_second": progress.get("inputRowsPerSecond"),
        "processed_rows_per_second": progress.get("processedRowsPerSecond"),
        "duration_ms": {_snake(k): durations.get(k) for k in _DURATIONS},
        "event_time_watermark": (progress.get("eventTime") or {}).get("watermark"),
        "state_operators": [
            {
                "operator_name": op.get("operatorName"),
                "num_rows_total": op.get("numRowsTotal"),
                "num_rows_updated": op.get("numRowsUpdated"),
                "memory_used_bytes": op.get("memoryUsedBytes"),
                "num_rows_dropped_by_watermark": op.get("numRowsDroppedByWatermark"),
            }
            for op in progress.get("stateOperators") or []
        ],
        "sources": [
            {
                "description": src.get("description"),
                "start_offset": json.dumps(src.get("startOffset")) if not isinstance(src.get("startOffset"), str) else src.get("startOffset"),
                "end_offset": json.dumps(src.get("endOffset")) if not isinstance(src.get("endOffset"), str) else src.get("endOffset"),
                "num_input_rows": src.get("numInputRows"),
                "input_rows_per_second": src.get("inputRowsPerSecond"),
                "processed_rows_per_second": src.get("processedRowsPerSecond"),
            }
            for src in progress.get("sources") or []
        ],
        "sink_description": (progress.get("sink") or {}).get("description"),
    }


class ProgressRecorder(StreamingQueryListener):
    """Listener writing one JSON file per progress event into ``folder``
    (any Hadoop file system), labelled with the configuration under test."""

    def __init__(self, spark: SparkSession, folder: str, config: str):
        self.spark = spark
        self.folder = folder
        self.config = config
        self.written = 0
        self.last_batch = -1

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress.json)
        record = progress_record(progress, self.config)
        name = f"progress-{record['run_id']}-{record['batch_id']}.json"
        _write_text(self.spark, os.path.join(self.folder, name), json.dumps(record) + "\n")
        self.written += 1
        self.last_batch = record["batch_id"]

    def wait_for(self, records: int, timeout_seconds: float = 60.0) -> bool:
        """Progress events arrive asynchronously; wait until ``records`` have
        been written (True) or the timeout passes (False)."""
        deadline = time.monotonic() + timeout_seconds
        while self.written < records and time.monotonic() < deadline:
            time.sleep(0.1)
        return self.written >= records

    def wait_for_batch(self, batch_id: int, timeout_seconds: float = 60.0) -> bool:
        """Wait until the report of a batch is written; reports arrive in the order of batches."""
        deadline = time.monotonic() + timeout_seconds
        while self.last_batch < batch_id and time.monotonic() < deadline:
            time.sleep(0.1)
        return self.last_batch >= batch_id

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
