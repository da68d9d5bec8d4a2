"""The call archive: raw call records whose fields are all text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.functions.payloads import decode_calls
from callwatch.functions.times import parse_date, parse_event_time
from callwatch.schemas import CALL_FIELDS, CALL_TEXT_SCHEMA, DATE_FIELDS, EVENT_TIME_FIELD


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive stored as Parquet, read with the fixed 14-field text schema."""
    return spark.read.schema(CALL_TEXT_SCHEMA).parquet(path)


def read_archive_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Archive files that each hold one JSON array of call objects.

    A multi-line file is not splittable, so parallelism comes from the number
    of files; prefer line-delimited files (``read_jsonl``) for large input.
    """
    return spark.read.schema(CALL_TEXT_SCHEMA).json(paths, multiLine=True)


def read_jsonl(spark: SparkSession, paths: str | list[str], streaming: bool = False) -> DataFrame:
    """Line-delimited JSON call files, one record per line, typed.

    Lines are split by Spark's text source (splittable, parallel across and
    within files) and decoded with the same rules as topic payloads.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(paths)
    return decode_calls(lines, value="value")


def event_time(df_col: str = EVENT_TIME_FIELD) -> Column:
    """Archive event time: ISO or compact text, read as UTC; else null."""
    return parse_event_time(F.col(df_col), accept_compact=True)


def with_event_time(df: DataFrame, name: str = "event_time") -> DataFrame:
    return df.withColumn(name, event_time())


def typed_calls(df: DataFrame) -> DataFrame:
    """Archive rows with the 14 fields typed; text fields unchanged."""
    cols = []
    for name in CALL_FIELDS:
        if name in DATE_FIELDS:
            cols.append(parse_date(F.col(name)).alias(name))
        elif name == EVENT_TIME_FIELD:
            cols.append(event_time(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def quarantine_reason() -> Column:
    """Why an archive row cannot be loaded, or null when it can."""
    return (
        F.when(F.col("crime_id").isNull(), F.lit("no_crime_id"))
        .when(F.col(EVENT_TIME_FIELD).isNotNull() & event_time().isNull(), F.lit("bad_event_time"))
    )
