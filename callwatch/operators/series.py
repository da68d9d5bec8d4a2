"""Regular count series and Fourier spectra of many keyed series.

Spark reduces events (or samples) to one value per (key, index), shuffles by
key and hands each series to NumPy's FFT in an Arrow batch. One series holds
at most its own length N of values, whatever the number of events behind
them, so group sizes are bounded by N rather than by the data.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwatch.operators.joins import bounded_broadcast

TYPE = "original_crime_type_name"


def bucket_counts(
    calls: DataFrame,
    origin: dt.datetime,
    n_buckets: int,
    step_seconds: int,
    key: str = TYPE,
    distinct_of: str = "crime_id",
    time_col: str = "event_time",
) -> DataFrame:
    """Sparse counts: distinct ``distinct_of`` per (key, bucket n) for events in
    [origin, origin + n_buckets * step). Null keys and events outside the span
    are left out; empty buckets have no row."""
    t = F.col(time_col)
    start = F.lit(origin).cast("timestamp")
    n = F.floor((F.unix_micros(t) - F.unix_micros(start)) / F.lit(step_seconds * 1_000_000)).cast("bigint")
    return (
        calls.filter(t.isNotNull() & F.col(key).isNotNull())
        .select(key, n.alias("n"), distinct_of)
        .filter((F.col("n") >= 0) & (F.col("n") < n_buckets))
        .groupBy(key, "n")
        .agg(F.count_distinct(distinct_of).alias("calls"))
    )


def fill_series(counts: DataFrame, origin: dt.datetime, n_buckets: int, step_seconds: int, key: str = TYPE) -> DataFrame:
    """Dense series: every key with a count gets all n in 0..n_buckets-1, with
    hour_start = origin + n * step and 0 where the sparse counts have no row."""
    axis = counts.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_buckets - 1).cast("bigint"))).alias("n"))
    start = F.unix_micros(F.lit(origin).cast("timestamp"))
    return axis.join(counts, [key, "n"], "left").select(
        key,
        "n",
        F.timestamp_micros(start + F.col("n") * F.lit(step_seconds * 1_000_000)).alias("hour_start"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
    )


def count_outliers(series: DataFrame, key: str = TYPE, sigmas: float = 3.0) -> DataFrame:
    """Buckets whose count exceeds the key's mean + sigmas * population s.d.
    over the whole dense series."""
    stats = series.groupBy(key).agg(F.avg("calls").alias("mean"), F.stddev_pop("calls").alias("sd"))
    return (
        series.join(stats, key)
        .filter(F.col("calls") > F.col("mean") + F.lit(sigmas) * F.col("sd"))
        .select(key, "hour_start", "calls", "mean", "sd")
    )


def _spark_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def fourier(
    samples: DataFrame,
    keys: list[str],
    length: str = "n_samples",
    index: str = "n",
    value: str = "value",
    one_sided: bool = False,
) -> DataFrame:
    """Discrete Fourier transform of every series, unscaled:
    X[k] = sum_n x[n] exp(-2 pi i k n / N).

    ``samples`` has one row per (keys, index) with the series length N in
    ``length``; indexes outside 0..N-1 and null indexes are ignored, missing
    samples and null values count as 0. A series with no samples yields zeros
    (give it one row with a null index). Output: keys, length, k, re, im for
    k in 0..N-1, or 0..floor(N/2) when ``one_sided``. No padding: N is the
    series' own length.
    """
    key_fields = ", ".join(f"`{k}` {_spark_type(samples, k)}" for k in keys)
    schema = f"{key_fields}, `{length}` bigint, k bigint, re double, im double"

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        n_len = int(pdf[length].iloc[0])
        if n_len <= 0:
            return pd.DataFrame({c: [] for c in keys + [length, "k", "re", "im"]})
        idx = pdf[index]
        ok = idx.notna() & (idx >= 0) & (idx < n_len)
        x = np.zeros(n_len)
        x[idx[ok].astype(np.int64).to_numpy()] = pdf.loc[ok, value].fillna(0.0).to_numpy(dtype=float)
        spectrum = np.fft.fft(x)
        top = n_len // 2 + 1 if one_sided else n_len
        out = pd.DataFrame(
            {"k": np.arange(top, dtype=np.int64), "re": spectrum.real[:top], "im": spectrum.imag[:top]}
        )
        for kcol in keys:
            out.insert(len(out.columns) - 3, kcol, pdf[kcol].iloc[0])
        out.insert(len(keys), length, n_len)
        return out

    cols = [*keys, length, index, value]
    return samples.select(*cols).groupBy(*keys).applyInPandas(transform, schema)


def amplitude_spectrum(
    spectrum: DataFrame,
    length: str = "n_samples",
    dt_col: str = "dt",
    double_nyquist: bool = True,
    inclusive_axis: bool = True,
) -> DataFrame:
    """One-sided amplitude spectrum from the transform's (k, re, im).

    magnitude = |X[k]|; amplitude = magnitude / N at k = 0, else 2 * magnitude / N.
    With ``double_nyquist=False`` the bin k = N/2 of an even N is not doubled
    either (its true amplitude). The frequency axis is k / ((N - 1) * dt) when
    ``inclusive_axis`` (an axis running from 0 to 1/dt inclusive), else the
    textbook k / (N * dt).
    """
    n = F.col(length).cast("double")
    mag = F.hypot(F.col("re"), F.col("im"))
    single = F.col("k") == 0
    if not double_nyquist:
        single = single | ((F.col(length) % 2 == 0) & (F.col("k") * 2 == F.col(length)))
    amp = F.when(single, mag / n).otherwise(F.lit(2.0) * mag / n)
    denom = (n - F.lit(1.0)) if inclusive_axis else n
    freq = F.try_divide(F.col("k").cast("double"), denom * F.col(dt_col))
    return (
        spectrum.filter(F.col("k") <= F.floor(F.col(length) / 2))
        .withColumn("magnitude", mag)
        .withColumn("amplitude", amp)
        .withColumn("frequency_hz", freq)
    )


def peak_bins(spectrum: DataFrame, keys: list[str], rel_tol: float = 1e-9, abs_tol: float = 0.0) -> DataFrame:
    """Per series, the non-zero bin with the greatest amplitude; bins within
    ``rel_tol`` of the greatest, or ``abs_tol``, count as ties, won by the smaller k.
    A constant series has only rounding errors there: ``abs_tol`` makes them equal."""
    nonzero = spectrum.filter(F.col("k") >= 1)
    w = Window.partitionBy(*keys)
    best = nonzero.withColumn("__max", F.max("amplitude").over(w)).filter(
        F.col("amplitude") >= F.col("__max") - F.greatest(F.col("__max") * F.lit(rel_tol), F.lit(abs_tol))
    )
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("k"))
    return best.withColumn("__r", first).filter(F.col("__r") == 1).drop("__r", "__max")


def clean_samples(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples ready for ``fourier``: copies of a (series_id, n) row count once
    (collapsed map-side before any shuffle), unknown series are dropped, and
    every known series is present, one row with a null ``n`` when it has no
    samples. Carries n_samples and dt from the series table."""
    distinct = samples.groupBy("series_id", "n").agg(F.first("value", ignorenulls=False).alias("value"))
    return series.select("series_id", "n_samples", "dt").join(distinct, "series_id", "left").select("series_id", "n_samples", "dt", "n", "value")


def sample_quality(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Per series: distinct in-range indexes present, missing ones, repeated
    rows, out-of-range rows and in-range indexes whose value is null.
    Series without samples report everything present as 0."""
    per_n = samples.groupBy("series_id", "n").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("value")).alias("distinct_rows"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null"),
    )
    lengths = bounded_broadcast(series.select("series_id", "n_samples"))
    in_range = (F.col("n") >= 0) & (F.col("n") < F.col("n_samples"))
    per_series = (
        per_n.join(lengths, "series_id")
        .groupBy("series_id")
        .agg(
            F.sum(in_range.cast("long")).alias("present"),
            F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.sum(F.when(~in_range, F.col("rows")).otherwise(0)).alias("out_of_range"),
            F.sum((in_range & (F.col("has_null") == 1)).cast("long")).alias("null_values"),
        )
    )
    present = F.coalesce(F.col("present"), F.lit(0)).cast("bigint")
    return series.select("series_id", "n_samples").join(per_series, "series_id", "left").select(
        "series_id",
        "n_samples",
        present.alias("present"),
        (F.col("n_samples") - present).cast("bigint").alias("missing"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.coalesce(F.col("null_values"), F.lit(0)).cast("bigint").alias("null_values"),
    )
