"""Forecast hourly counts from their daily and weekly cycles."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.operators.series import TYPE, bucket_counts

WEEK_HOURS = 168
#: Cycles that may be used, as periods in hours: a week and its halves and thirds, a day and its parts.
PERIODS = [168, 84, 56, 24, 12, 8, 6]
#: A cycle counts if its power is so many times what chance gives (chance exceeds it in one of twenty cases).
ABOVE_CHANCE = 3.0


def weekly_shape(totals: DataFrame, hours: int, first: int) -> DataFrame:
    """``hour`` (0 to 167, after a start at hour 0) and ``ratio``: the hour's share of the mean, from sparse totals (``n``, ``calls``).

    The totals from hour ``first`` to ``hours`` are whole weeks, so each cycle's strength is
    the mean of the counts times its cosine and sine. Cycles that could be chance are left out.
    Only one row of sums comes of any number of hours."""
    learnt = hours - first

    def wave(function, period: int, hour):
        return function(hour * F.lit(2 * math.pi / period))

    window = totals.where((F.col("n") >= first) & (F.col("n") < hours))
    sums = window.agg(
        (F.sum("calls") / learnt).alias("mean"), (F.sum(F.col("calls") * F.col("calls")) / learnt).alias("square"),
        *[(2 * F.sum(F.col("calls") * wave(f, p, F.col("n"))) / learnt).alias(f"{f.__name__}{p}") for p in PERIODS for f in (F.cos, F.sin)],
    )
    chance = 4 * (F.col("square") - F.col("mean") * F.col("mean")) / learnt
    ratio = F.lit(1.0)
    for p in PERIODS:
        a, b = F.col(f"cos{p}"), F.col(f"sin{p}")
        cycle = (a * wave(F.cos, p, F.col("hour")) + b * wave(F.sin, p, F.col("hour"))) / F.col("mean")
        ratio = ratio + F.when((a * a + b * b > ABOVE_CHANCE * chance) & (F.col("mean") > 0), cycle).otherwise(0.0)
    by_hour = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    return by_hour.select("hour", F.greatest(ratio, F.lit(0.0)).alias("ratio"))


def hourly_forecast(calls: DataFrame, origin: dt.datetime, hours: int, ahead: int = WEEK_HOURS, key: str = TYPE) -> DataFrame:
    """Expected calls of each ``key`` in each of the ``ahead`` hours after the ``hours`` since ``origin``.

    A key's mean follows the cycles that all calls share: single types are too rare to
    show cycles of their own. Calls outside the learning hours change nothing. Needs a week of them at least."""
    first = hours % WEEK_HOURS
    if hours < WEEK_HOURS:
        raise ValueError("a forecast needs at least one week of calls")
    counts = bucket_counts(calls, origin, hours, 3600, key=key)
    shape = weekly_shape(counts.groupBy("n").agg(F.sum("calls").alias("calls")), hours, first)
    means = counts.groupBy(key).agg((F.sum("calls") / hours).alias("mean"))
    last = F.unix_micros(F.lit(origin).cast("timestamp"))
    coming = means.select(key, "mean", F.explode(F.sequence(F.lit(hours), F.lit(hours + ahead - 1))).alias("n"))
    return coming.join(F.broadcast(shape), F.col("n") % WEEK_HOURS == F.col("hour")).select(
        key, F.timestamp_micros(last + F.col("n") * F.lit(3_600_000_000)).alias("hour_start"), (F.col("mean") * F.col("ratio")).alias("forecast")
    )
