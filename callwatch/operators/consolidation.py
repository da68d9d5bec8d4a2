"""One record per call from a table that holds several for some."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consolidated(records: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per ``key`` with the values on which all its records agree.

    A field is null where the records differ (null being a value), and its name is in
    ``conflicts``. ``rows`` counts the records, ``distinct_records`` the different ones.
    Equal records are merged first, wherever they lie; then each field needs only its
    least and greatest value and its number of nulls, which merge before the shuffle.
    """
    distinct = records.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("__rows"))
    summary = distinct.groupBy(key).agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        *[F.struct(F.min(f).alias("low"), F.max(f).alias("high"), F.count(f).alias("known")).alias(f) for f in fields],
    )

    def agree(field: str):
        values = F.col(field)
        return (values["known"] == 0) | ((values["known"] == F.col("distinct_records")) & (values["low"] == values["high"]))

    names = F.array(*[F.when(~agree(f), F.lit(f)) for f in sorted(fields)])
    return summary.select(
        key, *[F.when(agree(f), F.col(f)["low"]).alias(f) for f in fields],
        "rows", "distinct_records", F.array_compact(names).alias("conflicts"),
    )
