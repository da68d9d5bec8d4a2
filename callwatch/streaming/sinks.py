"""Sinks that survive restarts.

``foreachBatch`` delivers a micro-batch at least once: after a failure the
last batch runs again with the same id. Every writer here keys its output by
batch id and overwrites that key, so a re-run replaces its own output and the
table stays unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={int(batch_id)}")


class BatchTableWriter:
    """foreachBatch handler: writes each micro-batch to ``path/batch_id=N``,
    replacing whatever an earlier attempt at batch N wrote."""

    def __init__(self, path: str, transform=None):
        self.path = path
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch, batch_id) if self.transform else batch
        out.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))


class SplitBatchWriter:
    """foreachBatch handler writing accepted and rejected rows of each batch
    to two tables, both keyed by batch id. ``accept`` is a boolean column."""

    def __init__(self, accepted_path: str, rejected_path: str, accept: Column, accepted_cols, rejected_cols):
        self.accepted_path = accepted_path
        self.rejected_path = rejected_path
        self.accept = accept
        self.accepted_cols = accepted_cols
        self.rejected_cols = rejected_cols

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.filter(self.accept).select(*self.accepted_cols).write.mode("overwrite").parquet(
                batch_folder(self.accepted_path, batch_id)
            )
            batch.filter(~self.accept).select(*self.rejected_cols).write.mode("overwrite").parquet(
                batch_folder(self.rejected_path, batch_id)
            )
        finally:
            batch.unpersist()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``path`` with a ``batch_id`` column; empty
    (with the schema) when no batch has been written."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], full)


def latest_rows(batches: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Final table of update-mode output: per key, the row of the greatest
    ``order`` (the latest batch by default). Update rows carry running
    values, so they are replaced, never summed."""
    order = order or [BATCH_COL]
    values = [c for c in batches.columns if c not in keys and c != BATCH_COL]
    picked = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__v"))
    return picked.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back, so
    later work starts from the written files rather than the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
