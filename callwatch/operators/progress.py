"""Analyses of streaming progress records (one record per micro-batch).

Records logged twice alike share (run_id, batch_id) and count once. A batch
re-run after a restart is reported again under the new run; the report with
the latest timestamp (ties: greater run_id) speaks for the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwatch.operators.joins import bounded_broadcast


def distinct_reports(reports: DataFrame) -> DataFrame:
    return reports.dropDuplicates(["run_id", "batch_id"])


def state_rows(state_operators: str = "state_operators") -> Column:
    """Total state rows over a record's stateful operators (nulls skipped);
    null without any."""
    ops = F.col(state_operators)

    def add(acc: Column, op: Column) -> Column:
        v = op["num_rows_total"]
        return F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + v)

    return F.when(F.size(ops) > 0, F.aggregate(ops, F.lit(None).cast("bigint"), add))


def batch_table(reports: DataFrame) -> DataFrame:
    """One clean row per (query_id, batch_id), from its deciding report."""
    fields = [
        "run_id",
        "config",
        "name",
        "timestamp",
        "num_input_rows",
        "processed_rows_per_second",
        "duration_ms",
        "state_operators",
    ]
    picked = (
        distinct_reports(reports)
        .groupBy("query_id", "batch_id")
        .agg(F.max_by(F.struct(*fields), F.struct("timestamp", "run_id")).alias("r"))
    )
    return picked.select(
        "query_id",
        "batch_id",
        *[F.col("r")[c].alias(c) for c in fields[:6]],
        F.col("r")["duration_ms"]["trigger_execution"].alias("trigger_execution_ms"),
        state_rows("r.state_operators").alias("state_rows"),
    )


def steady_batches(reports: DataFrame, warmup: int = 2) -> DataFrame:
    """Reports after the first ``warmup`` batches of their run.

    The warm-up batches (the run's ``warmup`` lowest batch ids) are found with
    a rank filter, which Spark turns into a per-partition top-k before the
    shuffle, then removed with an anti join.
    """
    r = distinct_reports(reports)
    if warmup <= 0:
        return r
    rn = F.row_number().over(Window.partitionBy("run_id").orderBy("batch_id"))
    lows = r.select("run_id", "batch_id").withColumn("__rn", rn).filter(F.col("__rn") <= warmup).drop("__rn")
    return r.join(lows, ["run_id", "batch_id"], "left_anti")


def exact_ranks(
    values: DataFrame,
    group: str,
    value: str,
    fraction: float,
    ranks: dict[str, Callable[[Column], Column]],
    accuracy: int = 10000,
) -> DataFrame:
    """Exact values at 1-based ranks (functions of the group size ``n``,
    all near ``fraction`` of n) in each group, without holding a group in
    one task.

    A mergeable quantile sketch brackets the wanted ranks (its rank error is
    at most n / accuracy); rows below the bracket are only counted, and the
    exact ranks are read from a histogram of the distinct values inside it,
    about 8 n / accuracy of them. Groups where the bracket misses (small
    groups) fall back to their full range, which is then small.
    """
    delta = 4.0 / accuracy
    q = F.percentile_approx(value, [max(fraction - delta, 0.0), min(fraction + delta, 1.0)], accuracy)
    groups = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("__bmin"), F.max(value).alias("__bmax"), q.alias("__q")
    )
    groups = groups.select(
        group, "n", "__bmin", "__bmax", F.col("__q")[0].alias("__blo"), F.col("__q")[1].alias("__bhi"),
        *[fn(F.col("n")).alias(name) for name, fn in ranks.items()],
    )
    bounds = bounded_broadcast(groups.select(group, "__blo", "__bhi"))
    counted = values.join(bounds, group).groupBy(group).agg(
        F.sum((F.col(value) < F.col("__blo")).cast("long")).alias("__bbelow"),
        F.sum((F.col(value) <= F.col("__bhi")).cast("long")).alias("__bupto"),
    )
    rank_cols = [F.col(r) for r in ranks]
    first = F.least(*rank_cols) if len(rank_cols) > 1 else rank_cols[0]
    last = F.greatest(*rank_cols) if len(rank_cols) > 1 else rank_cols[0]
    valid = (F.col("__bbelow") < first) & (last <= F.col("__bupto"))
    plan = groups.join(counted, group).select(
        group,
        *ranks,
        F.when(valid, F.col("__blo")).otherwise(F.col("__bmin")).alias("__blo"),
        F.when(valid, F.col("__bhi")).otherwise(F.col("__bmax")).alias("__bhi"),
        F.when(valid, F.col("__bbelow")).otherwise(F.lit(0)).alias("__bbelow"),
    )
    plan = bounded_broadcast(plan)
    inside = values.join(plan, group).filter((F.col(value) >= F.col("__blo")) & (F.col(value) <= F.col("__bhi")))
    hist = inside.groupBy(group, value, "__bbelow", *ranks).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.col("__bbelow") + F.sum("__c").over(w))
    return hist.groupBy(group).agg(*[F.min(F.when(F.col("__cum") >= F.col(r), F.col(value))).alias(r) for r in ranks])


def steady_rates(reports: DataFrame, warmup: int = 2) -> DataFrame:
    """``config``, ``rate`` (processed rows/s) and ``ms`` (trigger time) of steady, non-empty batches."""
    kept = steady_batches(reports, warmup).filter(F.col("num_input_rows") > 0)
    return kept.select("config", F.col("processed_rows_per_second").alias("rate"), F.col("duration_ms.trigger_execution").alias("ms"))


def throughput_by_config(rates: DataFrame) -> DataFrame:
    """Throughput per configuration from ``steady_rates``: count, mean, exact median, min,
    max and sample s.d. of processed rows/s. Reads the rates several times: write them first."""
    kept = rates.select("config", "rate")
    stats = kept.groupBy("config").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.stddev_samp("rate").alias("stddev_rate"),
    )
    middle = exact_ranks(
        kept,
        "config",
        "rate",
        0.5,
        {"__lo": lambda n: F.floor((n + 1) / 2), "__hi": lambda n: F.floor(n / 2) + 1},
    )
    return (
        stats.join(middle, "config")
        .select(
            "config",
            "batches",
            "mean_rate",
            ((F.col("__lo") + F.col("__hi")) / 2).alias("median_rate"),
            "min_rate",
            "max_rate",
            F.when(F.col("batches") > 1, F.col("stddev_rate")).alias("stddev_rate"),
        )
    )


#: A normal value lies within so many standard errors of its mean in 95 of 100 cases.
NORMAL_95 = 1.96


def rate_differences(rates: DataFrame) -> DataFrame:
    """For each pair of configurations, whether one is really faster or the gap may be noise.

    From ``steady_rates``: the difference of the mean rates, its standard error and its 95 %
    interval. ``faster`` names a configuration only if the interval leaves out zero.
    Configurations with a single batch have no variance and are left out. Counts, means and
    variances merge from parts; the pairs are made of one row per configuration."""
    stats = rates.groupBy("config").agg(
        F.count("rate").alias("n"), F.avg("rate").alias("mean"), F.var_samp("rate").alias("variance")
    ).filter(F.col("n") >= 2)

    def side(name: str) -> DataFrame:
        return stats.select(F.col("config").alias(f"config_{name}"), F.col("mean").alias(f"mean_{name}"), (F.col("variance") / F.col("n")).alias(f"error_{name}"))

    pairs = side("a").join(F.broadcast(side("b")), F.col("config_a") < F.col("config_b"))
    difference, error = F.col("mean_a") - F.col("mean_b"), F.sqrt(F.col("error_a") + F.col("error_b"))
    found = pairs.select("config_a", "config_b", difference.alias("difference"), error.alias("standard_error"))
    margin = F.lit(NORMAL_95) * F.col("standard_error")
    found = found.withColumn("low", F.col("difference") - margin).withColumn("high", F.col("difference") + margin)
    return found.withColumn("faster", F.when(F.col("low") > 0, F.col("config_a")).when(F.col("high") < 0, F.col("config_b")))


def duration_quantiles(rates: DataFrame) -> DataFrame:
    """Nearest-rank p50 and p95 and the maximum of batch trigger time per
    configuration, from ``steady_rates``. Reads them several times: write them first."""
    kept = rates.filter(F.col("ms").isNotNull()).select("config", "ms")
    stats = kept.groupBy("config").agg(F.count(F.lit(1)).alias("batches"), F.max("ms").alias("max_ms"))
    p50 = exact_ranks(kept, "config", "ms", 0.5, {"p50_ms": lambda n: F.ceil(n * F.lit(0.5))})
    p95 = exact_ranks(kept, "config", "ms", 0.95, {"p95_ms": lambda n: F.ceil(n * F.lit(0.95))})
    return stats.join(p50, "config").join(p95, "config").select("config", "batches", "p50_ms", "p95_ms", "max_ms")


def intake_by_config(reports: DataFrame) -> DataFrame:
    """Rows taken per trigger by configuration, to confirm rate limits."""
    r = distinct_reports(reports).select("config", "num_input_rows")
    stats = r.groupBy("config").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum((F.col("num_input_rows") == 0).cast("long")).alias("empty_batches"),
        F.max("num_input_rows").alias("max_rows"),
        F.avg("num_input_rows").alias("mean_rows"),
    )
    at_max = (
        r.join(bounded_broadcast(stats.select("config", F.col("max_rows").alias("__m"))), "config")
        .groupBy("config")
        .agg(F.sum((F.col("num_input_rows") == F.col("__m")).cast("long")).alias("batches_at_max"))
    )
    return stats.join(at_max, "config").select("config", "batches", "empty_batches", "max_rows", "mean_rows", "batches_at_max")


def state_growth(reports: DataFrame) -> DataFrame:
    """State size per query over its batches: first, last and largest."""
    batches = batch_table(reports).filter(F.col("state_rows").isNotNull())
    return batches.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min_by("state_rows", "batch_id").alias("first_state_rows"),
        F.max_by("state_rows", "batch_id").alias("last_state_rows"),
        F.max("state_rows").alias("max_state_rows"),
    )


def restarts(reports: DataFrame) -> DataFrame:
    """Per query: runs, restarts, batches re-run under a later run, distinct
    batches and the span of report times."""
    r = distinct_reports(reports)
    per_query = r.groupBy("query_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    replayed = (
        r.groupBy("query_id", "batch_id")
        .agg(F.count_distinct("run_id").alias("__runs"))
        .groupBy("query_id")
        .agg(F.sum((F.col("__runs") >= 2).cast("long")).alias("replayed_batches"))
    )
    return per_query.join(replayed, "query_id").select(
        "query_id",
        "runs",
        (F.col("runs") - 1).alias("restarts"),
        "replayed_batches",
        "batches",
        "first_timestamp",
        "last_timestamp",
    )


_OFFSETS = "map<string, map<string, bigint>>"


def offset_span(start: Column, end: Column) -> Column:
    """Sum over the partitions of ``end`` of end - start, from offset JSON
    (topic -> partition -> offset); a partition missing from start counts
    from 0. Null when either text is not such an object."""
    s = F.from_json(start, _OFFSETS)
    e = F.from_json(end, _OFFSETS)

    def per_topic(acc, t):
        inner = F.aggregate(
            F.map_entries(t["value"]),
            F.lit(0).cast("bigint"),
            lambda a, p: a + p["value"] - F.coalesce(F.try_element_at(F.try_element_at(s, t["key"]), p["key"]), F.lit(0).cast("bigint")),
        )
        return acc + inner

    return F.when(s.isNotNull() & e.isNotNull(), F.aggregate(F.map_entries(e), F.lit(0).cast("bigint"), per_topic))


def offset_mismatches(reports: DataFrame) -> DataFrame:
    """Source elements whose offset span differs from their input rows, or
    whose offsets cannot be read."""
    r = distinct_reports(reports).select("run_id", "batch_id", "config", F.posexplode("sources").alias("source_index", "s"))
    span = offset_span(F.col("s.start_offset"), F.col("s.end_offset"))
    return (
        r.select(
            "run_id",
            "batch_id",
            F.col("source_index").cast("int").alias("source_index"),
            "config",
            F.col("s.num_input_rows").alias("num_input_rows"),
            span.alias("span"),
        )
        .filter(F.col("span").isNull() | ~F.col("span").eqNullSafe(F.col("num_input_rows")))
    )


def backlog(reports: DataFrame) -> DataFrame:
    """Per run: non-empty batches with a known arrival rate, and how many
    were processed more slowly than rows arrived."""
    r = distinct_reports(reports).filter((F.col("num_input_rows") > 0) & F.col("input_rows_per_second").isNotNull())
    return (
        r.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum((F.col("processed_rows_per_second") < F.col("input_rows_per_second")).cast("long")).alias("behind_batches"),
        )
        .withColumn("share_behind", F.col("behind_batches") / F.col("batches"))
    )
