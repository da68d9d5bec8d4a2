"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.session import run_dir, table_path


REMOVE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Paths of the tables that each enclosing ``scratch`` removes, the innermost last.
_scratch: ContextVar[tuple[list[str], ...]] = ContextVar("scratch", default=())


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written as Parquet under the shared folder of ``spark.checkpoint.dir``
    and read again: later steps start from the files, also after an executor is lost.
    Zstandard takes about half the space that the default codec takes for texts.
    ``keep`` leaves the table standing at the end of a ``scratch``, until the one around that ends.

    What Spark shuffled for it is removed at once: nothing reads it again, and it would stay
    on the disks of the executors until the driver happens to collect its garbage."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    for paths in (_scratch.get()[:-1] if keep else _scratch.get())[-1:]:
        paths.append(path)
    before = spark.conf.get(REMOVE_SHUFFLES_CONF, "false")
    spark.conf.set(REMOVE_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(REMOVE_SHUFFLES_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables written inside when it ends, but for those to keep.

    What leaves it must be written with ``keep`` or already computed."""
    paths: list[str] = []
    token = _scratch.set((*_scratch.get(), paths))
    try:
        yield
    finally:
        _scratch.reset(token)
        context = spark.sparkContext
        for path in paths:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from (and for a null id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


#: Rows of two or three numbers that every executor can hold (some tens of megabytes).
SMALL_ROWS = 500_000


def small_or_shuffled(df: DataFrame, size: str = "1") -> DataFrame:
    """Mark a written table of ids for broadcast if it is small; else Spark shuffles it.

    ``size`` is an SQL expression for the rows that a row counts as, if it holds an array.
    A broadcast spares the other side, often all texts, from being shuffled."""
    return F.broadcast(df) if (df.agg(F.expr(f"sum({size})")).first()[0] or 0) <= SMALL_ROWS else df


def numbered(df: DataFrame) -> DataFrame:
    """``df`` written with a column ``row_id`` that identifies its rows from then on, repeated ones too."""
    return written(df.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
