"""Incidents, consolidated records and forecasts on rows made up for the tests, and on the archive."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from callwatch.operators.consolidation import consolidated
from callwatch.operators.incidents import incidents
from callwatch.plans import archive_jobs as A
from callwatch.plans.common import SPAN_ORIGIN

START = dt.datetime(2026, 3, 1)


def plain_incidents(rows, gap):
    found, by_place = [], {}
    for place, kind, at, call in rows:
        if None not in (place, kind, at):
            by_place.setdefault((place, kind), []).append((at, call))
    for (place, kind), calls in by_place.items():
        calls.sort(key=lambda c: c[0])
        group = []
        for at, call in calls:
            if group and at - group[-1][0] > gap:
                found.append((place, kind, group))
                group = []
            group.append((at, call))
        found.append((place, kind, group))
    return sorted((p, k, g[0][0], g[-1][0], len({c for _, c in g})) for p, k, g in found)


@pytest.mark.parametrize("gap", [0, 7, 3600])
def test_incidents_equal_a_plain_version_with_a_busy_address(spark, gap):
    draw = random.Random(gap)
    rows = []
    for i in range(900):
        place = "busy" if i % 3 == 0 else draw.choice(["a", "b", "c", None])
        at = draw.choice([None, *[START + dt.timedelta(seconds=draw.randrange(200_000) // 60 * 60)] * 30])
        rows.append((place, draw.choice(["Fire", "Theft", None]), at, f"c{draw.randrange(500)}"))
    # Exactly one gap apart, and a microsecond more.
    rows += [("edge", "Fire", START + dt.timedelta(seconds=gap * k, microseconds=k // 2), f"e{k}") for k in range(4)]
    calls = spark.createDataFrame(rows, "address string, type string, event_time timestamp, crime_id string")
    found = incidents(calls.union(calls), ["address", "type"], gap)
    assert sorted(tuple(r) for r in found.collect()) == plain_incidents(rows, dt.timedelta(seconds=gap))


def test_consolidated_records_name_their_conflicts(spark):
    rows = [("1", "a", None), ("1", "a", None), ("1", "a", "x"), ("2", None, None), ("3", "b", "y"), ("3", "c", "y")]
    records = spark.createDataFrame(rows, "id string, kind string, note string")
    found = {r["id"]: tuple(r)[1:] for r in consolidated(records, "id", ["kind", "note"]).collect()}
    assert found == {"1": ("a", None, 3, 2, ["note"]), "2": (None, None, 1, 1, []), "3": (None, "y", 2, 2, ["kind"])}


def test_forecast_beats_the_mean_and_knows_no_later_calls(spark, sf001):
    forecast = A.call_load_forecast(spark, sf001).toPandas()
    assert (forecast["forecast"] >= 0).all() and forecast["hour_start"].nunique() == 168
    assert len(forecast) == 168 * forecast["original_crime_type_name"].nunique()
    series = A.regular_series(spark, sf001).toPandas()
    learnt, later = series[series["n"] < 552], series[series["n"] >= 552]
    mean = learnt.groupby("original_crime_type_name")["calls"].mean()
    both = forecast.merge(later, on=["original_crime_type_name", "hour_start"], how="left").fillna({"calls": 0})
    both["flat"] = both["original_crime_type_name"].map(mean)
    hourly = both.groupby("hour_start")[["forecast", "flat", "calls"]].sum()
    assert ((hourly["forecast"] - hourly["calls"]) ** 2).sum() <= 0.9 * ((hourly["flat"] - hourly["calls"]) ** 2).sum()
    assert ((both["forecast"] - both["calls"]) ** 2).sum() <= 1.05 * ((both["flat"] - both["calls"]) ** 2).sum()


def test_later_calls_change_no_forecast(spark):
    from callwatch.operators.forecast import hourly_forecast

    hours = [h for d in range(8) for h in range(24 * d + 8, 24 * d + 16)]
    calls = spark.createDataFrame([(f"c{h}", "Fire", START + dt.timedelta(hours=h)) for h in hours], "crime_id string, original_crime_type_name string, event_time timestamp")
    before = calls.where(F.col("event_time") < F.lit(START + dt.timedelta(days=7)))
    found, same = (sorted(tuple(r) for r in hourly_forecast(c, SPAN_ORIGIN, 168).collect()) for c in (calls, before))
    assert found == same and len(found) == 168
    assert found[12][2] > 2 * found[0][2]
    with pytest.raises(ValueError):
        hourly_forecast(calls, SPAN_ORIGIN, 100)
