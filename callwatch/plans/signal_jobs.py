"""Batch jobs over evenly sampled series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwatch.operators import series as S
from callwatch.schemas import SIGNAL_SAMPLES_SCHEMA, SIGNAL_SERIES_SCHEMA
from callwatch.session import table_path, use_utc


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    series = spark.read.schema(SIGNAL_SERIES_SCHEMA).parquet(table_path(tables_dir, "signal_series"))
    samples = spark.read.schema(SIGNAL_SAMPLES_SCHEMA).parquet(table_path(tables_dir, "signal_samples"))
    return series, samples


def _transform(spark: SparkSession, tables_dir: str, one_sided: bool) -> DataFrame:
    series, samples = _inputs(spark, tables_dir)
    return S.fourier(S.clean_samples(series, samples), ["series_id", "dt"], one_sided=one_sided)


def series_fft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All N complex bins of every series' discrete Fourier transform."""
    return _transform(spark, tables_dir, one_sided=False).select("series_id", "k", "re", "im")


def _spectrum(spark: SparkSession, tables_dir: str, standard: bool) -> DataFrame:
    spectrum = _transform(spark, tables_dir, one_sided=True)
    return S.amplitude_spectrum(spectrum, double_nyquist=not standard, inclusive_axis=not standard)


def signal_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided amplitude spectrum, every non-zero bin doubled (Nyquist
    included) and frequencies on an axis from 0 to 1/dt inclusive."""
    return _spectrum(spark, tables_dir, standard=False).select("series_id", "k", "frequency_hz", "magnitude", "amplitude")


def signal_spectrum_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided amplitude spectrum with textbook scaling and frequency k/(N dt)."""
    return _spectrum(spark, tables_dir, standard=True).select("series_id", "k", "frequency_hz", "magnitude", "amplitude")


def signal_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant tone of every series of two or more samples."""
    spectrum = _spectrum(spark, tables_dir, standard=False).filter(F.col("n_samples") >= 2)
    return S.peak_bins(spectrum, ["series_id"]).select("series_id", "k", "frequency_hz", "amplitude")


def signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, repeated, out-of-range and null samples per series."""
    series, samples = _inputs(spark, tables_dir)
    return S.sample_quality(series, samples)


# Reference SQL (DuckDB) over views named like the tables.

SIGNAL_QUALITY_SQL = """SELECT s.series_id, s.n_samples,
       CAST(count(DISTINCT x.n) FILTER (WHERE x.n >= 0 AND x.n < s.n_samples) AS BIGINT) AS present,
       CAST(s.n_samples - count(DISTINCT x.n) FILTER (WHERE x.n >= 0 AND x.n < s.n_samples) AS BIGINT) AS missing,
       CAST(count(x.n) - count(DISTINCT (x.n, x.value)) FILTER (WHERE x.n IS NOT NULL) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE x.n < 0 OR x.n >= s.n_samples) AS BIGINT) AS out_of_range,
       CAST(count(DISTINCT x.n) FILTER (WHERE x.n >= 0 AND x.n < s.n_samples AND x.value IS NULL) AS BIGINT) AS null_values
FROM signal_series s LEFT JOIN signal_samples x ON x.series_id = s.series_id
GROUP BY s.series_id, s.n_samples"""
