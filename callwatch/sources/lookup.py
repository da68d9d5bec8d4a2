"""The disposition-code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.schemas import LOOKUP_SCHEMA


def read_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the lookup once; a missing file fails the job.

    JSON files (``.json`` or ``fmt="json"``) hold one multi-line JSON array
    of objects; other paths are Parquet. Both are read with the fixed
    two-column schema.
    """
    if fmt == "json" or (fmt is None and path.endswith(".json")):
        return spark.read.schema(LOOKUP_SCHEMA).json(path, multiLine=True)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path)


def lookup_pairs(lookup: DataFrame) -> DataFrame:
    """Distinct (disposition_code, description) pairs: a repeated row counts
    once, a code with two descriptions stays twice."""
    return lookup.select("disposition_code", "description").distinct()


def single_descriptions(lookup: DataFrame) -> DataFrame:
    """One row per code: its description when it has exactly one distinct
    description, else null."""
    return lookup.groupBy("disposition_code").agg(
        F.when(F.count_distinct("description") == 1, F.max("description")).alias("description")
    )


def duplicate_codes(lookup: DataFrame) -> DataFrame:
    """Codes listed on two or more rows, with their row count and number of
    distinct non-null descriptions. Repeated codes inflate joined counts."""
    return (
        lookup.groupBy("disposition_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("description").alias("descriptions"))
        .filter(F.col("rows") >= 2)
    )
