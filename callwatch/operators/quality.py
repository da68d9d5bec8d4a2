"""Data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.text import is_blank


def field_completeness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: rows, nulls, blank texts and exact distinct values.

    Null and blank counts come from one pass without a shuffle. Distinct
    values are counted after unpivoting to (field, value) and aggregating
    with map-side combine, so a column dominated by one value cannot skew.
    """
    columns = list(columns or df.columns)
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.sum(is_blank(F.col(c).cast("string")).cast("long")).alias(f"b_{i}") for i, c in enumerate(columns)],
    )
    per_field = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col("rows"),
                        F.coalesce(F.col(f"n_{i}"), F.lit(0)).alias("nulls"),
                        F.coalesce(F.col(f"b_{i}"), F.lit(0)).alias("blanks"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.field", "s.value")
    distinct = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_field.join(F.broadcast(distinct), "field", "left").select(
        "field", "rows", "nulls", "blanks", F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values")
    )
