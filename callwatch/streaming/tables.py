"""Tables with one row per key that stay current while a stream runs.

Every micro-batch writes its rows once. Every few batches they are merged with the
table's last state into a new one. A reader takes the newest complete state and the
batches after it, so it sees all finished batches at any time, also while a merge runs or
after one was cut off. Folders are used in turns, so storage stays bounded and nothing
has to be deleted: a reader has the time of ``merge_every`` batches before a folder
that it reads is written anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
#: States kept at a time: the newest, the one before it, and the one being written.
STATES = 3

_MERGE = T.StructType([T.StructField("through", T.LongType()), T.StructField("state", T.IntegerType())])


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key (nulls are keys too) the row with the greatest ``order``, with all its columns."""
    others = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__newest"))
    return picked.select(*keys, *[F.col("__newest")[c].alias(c) for c in others]).select(*rows.columns)


class KeyedTable:
    """A table under ``path`` of the newest row per key; call it as the handler of each batch.

    ``order`` names the columns that tell which of two rows is newer: the batch by default,
    as for running values. A batch that is run again replaces its own rows, so the table
    stays as it was. ``transform`` (batch, batch id) is applied to each batch first.
    """

    def __init__(
        self, path: str, schema: T.StructType, keys: list[str], order: list[str] | None = None,
        merge_every: int = 20, transform: Callable[[DataFrame, int], DataFrame] | None = None,
    ):
        self.path, self.keys, self.order = path, list(keys), list(order or [BATCH])
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        self.merge_every = max(1, merge_every)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch, batch_id) if self.transform else batch
        rows = rows.select(*self.columns, F.lit(int(batch_id)).cast("long").alias(BATCH))
        place = os.path.join(self.path, "batches", f"part-{batch_id % (2 * self.merge_every)}")
        rows.write.mode("overwrite").parquet(place)
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(batch.sparkSession, int(batch_id))

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        through, state = self._last_merge(spark)
        if through >= batch_id:  # The batch is run again after its merge.
            return
        state = (state + 1) % STATES
        newest_rows(self._rows(spark), self.keys, self.order).write.mode("overwrite").parquet(self._state_path(state))
        # This one row makes the new state known, once it is complete.
        done = spark.createDataFrame([(batch_id, state)], _MERGE)
        done.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, "merges", f"through-{batch_id}"))

    def _state_path(self, state: int) -> str:
        return os.path.join(self.path, "states", f"state-{state}")

    def _last_merge(self, spark: SparkSession) -> tuple[int, int]:
        merges = _read(spark, os.path.join(self.path, "merges", "*"), _MERGE)
        last = merges.agg(F.max(F.struct("through", "state"))).first()[0]
        return (last["through"], last["state"]) if last else (-1, -1)

    def _rows(self, spark: SparkSession) -> DataFrame:
        through, state = self._last_merge(spark)
        batches = _read(spark, os.path.join(self.path, "batches", "*"), self.schema).where(F.col(BATCH) > through)
        return batches if through < 0 else _read(spark, self._state_path(state), self.schema).union(batches)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last finished batch; empty before the first one."""
        return newest_rows(self._rows(spark), self.keys, self.order).select(*self.columns)


def current_rows(spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Read a table that another session keeps, with the schema found in its files."""
    schema = spark.read.parquet(os.path.join(path, "batches", "*")).schema
    return KeyedTable(path, T.StructType([f for f in schema if f.name != BATCH]), keys, order).read(spark)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)
