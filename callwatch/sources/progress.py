"""Streaming progress records, one per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callwatch.schemas import PROGRESS_SCHEMA


def read_progress(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read progress records with the fixed schema, from Parquet or from the
    JSON lines written by ``callwatch.streaming.progress.ProgressRecorder``."""
    if fmt == "json":
        return spark.read.schema(PROGRESS_SCHEMA).json(path)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
