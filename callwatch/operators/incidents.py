"""Calls grouped into incidents: sessions of calls of one kind at one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incidents(
    calls: DataFrame, by: list[str], gap_seconds: int = 3600, time_col: str = "event_time", call_id: str = "crime_id"
) -> DataFrame:
    """Sessions of calls with equal ``by`` columns, each at most ``gap_seconds`` after the one before.

    Per incident: first and last event time and the number of distinct calls. Rows without
    an event time or with a null in ``by`` are left out; repeated rows change nothing.

    Time is cut into slices as long as the gap. Calls in one slice always belong
    together, so each slice is first reduced to its earliest and latest call, wherever its
    rows lie. Only these pairs are put in order per place, at most one per slice: a
    busy address costs as many rows there as there are slices, not calls.
    """
    gap = max(0, gap_seconds) * 1_000_000
    micros = F.unix_micros(time_col)
    known = calls.where(F.col(time_col).isNotNull())
    for column in by:
        known = known.where(F.col(column).isNotNull())
    sliced = known.select(*by, F.floor(micros / F.lit(max(gap, 1))).alias("slice"), F.col(time_col).alias("at"), F.col(call_id).alias("call"))

    order = Window.partitionBy(*by).orderBy("slice")
    ends = sliced.groupBy(*by, "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(order)
    begins = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > gap)
    parts = ends.withColumn("begin", F.when(begins, F.col("first")))
    parts = parts.withColumn("first_call", F.last("begin", ignorenulls=True).over(order))

    spans = parts.groupBy(*by, "first_call").agg(F.max("last").alias("last_call"))
    # A call may occur in several slices of an incident: bring its rows together first, then count per incident.
    placed = sliced.select(*by, "slice", "call").distinct().join(parts.select(*by, "slice", "first_call"), [*by, "slice"])
    counted = placed.select(*by, "first_call", "call").distinct().groupBy(*by, "first_call").agg(F.count("call").alias("calls"))
    return spans.join(counted, [*by, "first_call"]).select(*by, "first_call", "last_call", "calls")
