"""Spectra: known tones, a direct O(N^2) transform, and transform laws."""

import collections
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from callwatch.operators import series as S
from callwatch.plans import archive_jobs as A
from callwatch.plans import signal_jobs as G

TONES = {
    "t1": (32, [(1, 1)]),
    "t3": (32, [(1, 3)]),
    "t4x3": (32, [(4, 3)]),
    "two32": (32, [(1, 2), (1, 6)]),
    "two64": (64, [(1, 2), (1, 6)]),
    "mix64": (64, [(1.5, 4), (3, 10)]),
}


def _tone_rows():
    rows = []
    for sid, (n, parts) in TONES.items():
        for i in range(n):
            rows.append((sid, n, 1.0, i, sum(a * math.sin(2 * math.pi * f * i / n) for a, f in parts)))
    for i in range(8):
        rows.append(("const", 8, 1.0, i, 5.0))
        rows.append(("alt", 8, 1.0, i, 1.0 if i % 2 == 0 else -1.0))
    rows.append(("empty", 4, 1.0, None, None))
    return rows


@pytest.fixture(scope="module")
def tones(spark):
    return spark.createDataFrame(_tone_rows(), "series_id string, n_samples long, dt double, n long, value double")


def _amps(spark_df):
    out = collections.defaultdict(dict)
    for r in spark_df.collect():
        out[r.series_id][r.k] = r.amplitude
    return out


def test_known_tones(tones):
    spec = S.amplitude_spectrum(S.fourier(tones, ["series_id", "dt"], one_sided=True), double_nyquist=False)
    amps = _amps(spec)
    expected = {
        "t1": {1: 1.0},
        "t3": {3: 1.0},
        "t4x3": {3: 4.0},
        "two32": {2: 1.0, 6: 1.0},
        "two64": {2: 1.0, 6: 1.0},
        "mix64": {4: 1.5, 10: 3.0},
        "const": {0: 5.0},
        "alt": {4: 1.0},
        "empty": {},
    }
    for sid, peaks in expected.items():
        n = TONES.get(sid, (8 if sid in ("const", "alt") else 4,))[0]
        assert sorted(amps[sid]) == list(range(n // 2 + 1))
        for k, a in amps[sid].items():
            assert a == pytest.approx(peaks.get(k, 0.0), abs=1e-9), (sid, k)


def test_nyquist_doubled_in_reference_scaling(tones):
    spec = S.amplitude_spectrum(S.fourier(tones.filter("series_id = 'alt'"), ["series_id", "dt"], one_sided=True), double_nyquist=True)
    assert _amps(spec)["alt"][4] == pytest.approx(2.0)


def test_leaking_tone_and_frequency_axes(spark):
    n, dt = 128, 0.01
    rows = [("s", n, dt, i, math.sin(2 * math.pi * 10 * i * dt)) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id string, n_samples long, dt double, n long, value double")
    spectrum = S.fourier(df, ["series_id", "dt"], one_sided=True)
    inclusive = {r.k: r for r in S.amplitude_spectrum(spectrum, inclusive_axis=True).collect()}
    textbook = {r.k: r for r in S.amplitude_spectrum(spectrum, inclusive_axis=False).collect()}
    for k, a in {11: 0.106844, 12: 0.236492, 13: 0.933124, 14: 0.153782}.items():
        assert inclusive[k].amplitude == pytest.approx(a, abs=1e-6)
    assert textbook[13].frequency_hz == pytest.approx(10.15625)
    assert inclusive[13].frequency_hz == pytest.approx(10.236220, abs=1e-6)


def _samples(tables_dir):
    series = {r["series_id"]: r for r in pq.read_table(f"{tables_dir}/signal_series.parquet").to_pylist()}
    x = {sid: np.zeros(r["n_samples"]) for sid, r in series.items()}
    for r in pq.read_table(f"{tables_dir}/signal_samples.parquet").to_pylist():
        s = series.get(r["series_id"])
        if s is not None and 0 <= r["n"] < s["n_samples"] and r["value"] is not None:
            x[r["series_id"]][r["n"]] = r["value"]
    return series, x


def _direct_dft(x):
    n = len(x)
    idx = np.arange(n)
    return np.exp(-2j * np.pi * np.outer(idx, idx) / n) @ x


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_series_fft_equals_direct_transform(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    series, x = _samples(tables_dir)
    got = collections.defaultdict(dict)
    for r in G.series_fft(spark, tables_dir).collect():
        got[r.series_id][r.k] = complex(r.re, r.im)
    assert set(got) == {s for s in series if series[s]["n_samples"] > 0}
    for sid, values in x.items():
        want = _direct_dft(values)
        tol = 1e-9 * (1 + np.abs(values).sum())
        have = np.array([got[sid][k] for k in range(len(values))])
        assert np.all(np.abs(have - want) <= np.maximum(tol, 1e-6 * np.abs(want))), sid
        assert have[0] == pytest.approx(values.sum(), abs=tol)
        # Parseval: sum |x|^2 = sum |X|^2 / N
        assert (np.abs(have) ** 2).sum() / len(values) == pytest.approx((values**2).sum(), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_signal_spectra_and_peaks(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    series, x = _samples(tables_dir)
    ref = {(r.series_id, r.k): r for r in G.signal_spectrum(spark, tables_dir).collect()}
    std = {(r.series_id, r.k): r for r in G.signal_spectrum_standard(spark, tables_dir).collect()}
    peaks = {r.series_id: r for r in G.signal_peaks(spark, tables_dir).collect()}
    for sid, values in x.items():
        n, dt = len(values), series[sid]["dt"]
        mag = np.abs(np.fft.fft(values))[: n // 2 + 1]
        amp = np.where(np.arange(len(mag)) == 0, mag / n, 2 * mag / n)
        for k in range(len(mag)):
            assert ref[(sid, k)].amplitude == pytest.approx(amp[k], rel=1e-6, abs=1e-9)
            assert ref[(sid, k)].frequency_hz == pytest.approx(k / ((n - 1) * dt))
            single = k == 0 or (n % 2 == 0 and 2 * k == n)
            assert std[(sid, k)].amplitude == pytest.approx(mag[k] / n if single else 2 * mag[k] / n, rel=1e-6, abs=1e-9)
            assert std[(sid, k)].frequency_hz == pytest.approx(k / (n * dt))
        best = max(amp[1:])
        k_best = min(k for k in range(1, len(amp)) if amp[k] >= best * (1 - 1e-9))
        assert peaks[sid].k == k_best


def test_call_spectrum_matches_numpy_on_hourly_counts(spark, sf001):
    counts = collections.defaultdict(lambda: np.zeros(720))
    for r in A.regular_series(spark, sf001).collect():
        counts[r.original_crime_type_name][r.n] = r.calls
    spec = collections.defaultdict(dict)
    for r in A.call_spectrum(spark, sf001).collect():
        spec[r.original_crime_type_name][r.k] = r
    assert set(spec) == set(counts)
    for t, x in counts.items():
        mag = np.abs(np.fft.fft(x))[:361]
        for k in range(361):
            a = mag[k] / 720 if k == 0 else 2 * mag[k] / 720
            assert spec[t][k].amplitude == pytest.approx(a, rel=1e-6, abs=1e-6)
            assert spec[t][k].frequency_hz == pytest.approx(k / (719 * 3600))
    for r in A.spectrum_peaks(spark, sf001).collect():
        amps = [spec[r.original_crime_type_name][k].amplitude for k in range(1, 361)]
        # Bins equal within rounding are ties, won by the smaller k.
        assert r.k == 1 + min(i for i, a in enumerate(amps) if a >= max(amps) * (1 - 1e-9))
        assert r.period_hours == pytest.approx(720 / r.k)


def test_bins_of_a_constant_series_are_equal(spark):
    # Made-up amplitudes: rounding errors, and a peak that isn't one.
    rows = [("flat", 1, 1e-16), ("flat", 144, 9e-16), ("tone", 1, 1.0), ("tone", 7, 3.0), ("tone", 9, 3.0 + 1e-10)]
    spectrum = spark.createDataFrame(rows, "series string, k long, amplitude double")
    assert {r.series: r.k for r in S.peak_bins(spectrum, ["series"], abs_tol=1e-9).collect()} == {"flat": 1, "tone": 7}
