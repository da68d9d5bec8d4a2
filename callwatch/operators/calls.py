"""Aggregations over call records (archive rows or decoded messages).

Inputs carry an event-time column (``event_time`` by default) already parsed;
text columns are compared exactly, with nulls forming their own groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwatch.functions.text import fold_type
from callwatch.functions.times import HOUR_LABEL_PATTERN, time_label, window_start

TYPE = "original_crime_type_name"
DISPOSITION = "disposition"


def hourly_counts(calls: DataFrame, by: list[str] | None = None, time_col: str = "event_time") -> DataFrame:
    """Count calls per ``by`` columns and event-hour label (yyyy/MM/dd HH).

    The label is a string, so on a stream a watermark does not drop or evict
    anything: late rows keep counting, as in a batch run.
    """
    by = list(by if by is not None else [TYPE, DISPOSITION])
    return (
        calls.select(*by, time_label(F.col(time_col), HOUR_LABEL_PATTERN).alias("call_date_hour"))
        .groupBy(*by, "call_date_hour")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def call_volume(calls: DataFrame, pattern: str = "yyyy-MM-dd", time_col: str = "event_time", count_name: str = "calls") -> DataFrame:
    """Calls per time frame named by a date-time pattern (default: per day)."""
    return (
        calls.select(time_label(F.col(time_col), pattern).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def window_counts(
    calls: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    by: list[str] | None = None,
    time_col: str = "event_time",
    count_name: str = "calls",
) -> DataFrame:
    """Calls per event-time window [start, start + size) and ``by`` columns.

    Windows start at whole multiples of the slide (the size when tumbling)
    from the epoch; a call counts once in every window that holds it. Calls
    without an event time are left out.
    """
    by = list(by if by is not None else [TYPE])
    w = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (
        calls.filter(F.col(time_col).isNotNull())
        .groupBy(w.alias("w"), *by)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, count_name)
    )


def window_label_counts(
    calls: DataFrame,
    size_seconds: int,
    slide_seconds: int | None = None,
    by: list[str] | None = None,
    time_col: str = "call_date_time",
    count_name: str = "count",
) -> DataFrame:
    """Like ``window_counts`` but keyed on computed window starts instead of
    Spark's ``window``: on a stream a watermark then never drops late rows
    nor evicts windows, so results equal a batch run over the same messages.
    Overlapping windows expand each call into size/slide window starts.
    """
    by = list(by if by is not None else [TYPE])
    slide_seconds = slide_seconds or size_seconds
    ts = F.col(time_col)
    last = window_start(ts, slide_seconds)
    copies = -(-size_seconds // slide_seconds)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(copies - 1)),
        lambda i: F.timestamp_micros(F.unix_micros(last) - i.cast("bigint") * F.lit(slide_seconds * 1_000_000).cast("bigint")),
    )
    exploded = calls.filter(ts.isNotNull()).select(*by, ts.alias("__t"), F.explode(starts).alias("window_start"))
    exploded = exploded.filter(F.col("window_start") + F.make_interval(secs=F.lit(size_seconds)) > F.col("__t"))
    return (
        exploded.groupBy("window_start", *by)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            "window_start",
            (F.col("window_start") + F.make_interval(secs=F.lit(size_seconds))).alias("window_end"),
            *by,
            count_name,
        )
    )


def disposition_shares(calls: DataFrame) -> DataFrame:
    """Share of each call type's calls ending in each disposition."""
    counts = calls.groupBy(TYPE, DISPOSITION).agg(F.count(F.lit(1)).alias("calls"))
    per_type = Window.partitionBy(TYPE)
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(per_type))


def top_per_day(
    calls: DataFrame, item: str, k: int, distinct_of: str | None = None, time_col: str = "event_time"
) -> DataFrame:
    """The ``k`` items with the most calls on each UTC day.

    Calls count rows, or distinct values of ``distinct_of``. Ranks break ties
    by item text ascending. The rank filter lets Spark keep only the top rows
    of each day before the shuffle (window group limit).
    """
    day = F.to_date(F.col(time_col))
    base = calls.filter(F.col(time_col).isNotNull() & F.col(item).isNotNull())
    if distinct_of:
        base = base.filter(F.col(distinct_of).isNotNull())
        counted = base.groupBy(day.alias("day"), item).agg(F.count_distinct(distinct_of).alias("calls"))
    else:
        counted = base.groupBy(day.alias("day"), item).agg(F.count(F.lit(1)).alias("calls"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("calls"), F.asc(item)))
    return counted.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", "rank", item, "calls")


def distinct_per_day(calls: DataFrame, item: str, rsd: float = 0.01, time_col: str = "event_time") -> DataFrame:
    """Estimated distinct values of ``item`` per UTC day (HyperLogLog++,
    relative standard deviation ``rsd``); fixed memory per day."""
    return (
        calls.filter(F.col(time_col).isNotNull() & F.col(item).isNotNull())
        .groupBy(F.to_date(F.col(time_col)).alias("day"))
        .agg(F.approx_count_distinct(item, rsd).alias("addresses"))
    )


def weekday_hour_profile(
    spark: SparkSession, calls: DataFrame, origin: dt.datetime, days: int, time_col: str = "event_time"
) -> DataFrame:
    """Calls by ISO weekday (1 = Monday) and hour of day over ``days`` days
    from ``origin``, all 168 cells present, with the mean per calendar day of
    that weekday."""
    start = F.lit(origin).cast("timestamp")
    end = F.lit(origin + dt.timedelta(days=days)).cast("timestamp")
    t = F.col(time_col)
    counts = (
        calls.filter((t >= start) & (t < end))
        .groupBy((F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    dates = spark.range(days).select(
        (F.weekday(F.date_add(F.lit(origin.date()), F.col("id").cast("int"))) + 1).alias("weekday")
    )
    days_per_weekday = dates.groupBy("weekday").agg(F.count(F.lit(1)).alias("n_days"))
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return (
        grid.join(F.broadcast(counts), ["weekday", "hour"], "left")
        .join(F.broadcast(days_per_weekday), "weekday", "left")
        .select(
            "weekday",
            "hour",
            F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
            F.try_divide(F.coalesce(F.col("calls"), F.lit(0)).cast("double"), F.col("n_days")).alias("mean_per_day"),
        )
    )


def normalised_type_counts(calls: DataFrame) -> DataFrame:
    """Calls per call type after folding case and white space, with the
    number of raw spellings folded into each."""
    key = fold_type(F.col(TYPE))
    return (
        calls.select(key.alias("type_key"), TYPE)
        .filter(F.col("type_key").isNotNull() & (F.col("type_key") != ""))
        .groupBy("type_key")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct(TYPE).alias("spellings"))
    )


def unknown_codes(calls: DataFrame, lookup: DataFrame) -> DataFrame:
    """Disposition texts matching no lookup code, with their counts and
    whether trimming and upper-casing would make them match."""
    from callwatch.operators.joins import bounded_broadcast

    def codes(name: str) -> DataFrame:
        return bounded_broadcast(lookup.select(F.col("disposition_code").alias(name)).distinct())

    counts = calls.filter(F.col(DISPOSITION).isNotNull()).groupBy(DISPOSITION).agg(F.count(F.lit(1)).alias("calls"))
    unknown = counts.join(codes("__code"), F.col(DISPOSITION) == F.col("__code"), "left_anti")
    folded = F.upper(F.regexp_replace(F.col(DISPOSITION), r"(?U)^\s+|\s+$", ""))
    return (
        unknown.withColumn("__folded", folded)
        .join(codes("__near"), F.col("__folded") == F.col("__near"), "left")
        .select(DISPOSITION, "calls", F.col("__near").isNotNull().alias("near_match"))
    )
