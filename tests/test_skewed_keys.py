"""Operators that order or group by key stay correct when one key holds a
large share of the rows and is split across tasks and Arrow batches."""

import datetime as dt
import random

from callwatch.operators.messages import value_history


def _history(rows):
    by_key = {}
    for k, v, ts, p, o in sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4])):
        by_key.setdefault(k, []).append(v)
    out = {}
    for k, vs in by_key.items():
        if len(set(vs)) >= 2:
            out[k] = (len(vs), vs[0], vs[-1], sum(1 for a, b in zip(vs, vs[1:]) if a != b))
    return out


def test_value_history_with_a_hot_key(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    # One hot call with 6000 messages, runs of equal values and some nulls.
    value = "A"
    for i in range(6000):
        if rnd.random() < 0.05:
            value = rnd.choice(["A", "B", None, "C"])
        rows.append(("hot", value, t0 + dt.timedelta(seconds=rnd.randrange(0, 10**6)), rnd.randrange(2), i))
    for c in range(300):
        for i in range(rnd.randrange(1, 5)):
            rows.append((f"c{c}", rnd.choice(["A", "B", None]), t0 + dt.timedelta(seconds=rnd.randrange(0, 10**6)), 0, 10_000 + c * 10 + i))
    df = spark.createDataFrame(rows, "crime_id string, disposition string, timestamp timestamp, partition int, offset long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = {r.crime_id: (r.messages, r.first_disposition, r.last_disposition, r.changes) for r in value_history(df, "crime_id", "disposition", partitions=7).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == _history(rows)


def test_exact_ranks_on_a_large_group(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from callwatch.operators.progress import exact_ranks

    rnd = np.random.default_rng(3)
    big = rnd.integers(0, 5000, size=60000)
    small = rnd.normal(size=7)
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in small] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r.g: (r.lo, r.hi, r.p95)
        for r in exact_ranks(
            df, "g", "v", 0.5, {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.floor(n / 2) + 1, "p95": lambda n: F.ceil(n * F.lit(0.5))}, accuracy=1000
        ).collect()
    }
    for name, vals in [("big", big.astype(float)), ("small", small), ("one", np.array([4.0]))]:
        s = np.sort(vals)
        n = len(s)
        assert got[name] == (s[(n + 1) // 2 - 1], s[n // 2], s[int(np.ceil(0.5 * n)) - 1])
