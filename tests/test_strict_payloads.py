"""Payloads that are not exactly one JSON object, and dates with something after them (all made up for the test)."""

import datetime as dt
import os
import subprocess
import sys

import pytest

from callwatch.functions.payloads import decode_calls, extract_fields
from callwatch.functions.times import parse_date

GOOD = '{"crime_id": "1", "call_date_time": "2026-03-04T10:00:00.000"}'


@pytest.mark.parametrize(
    ("payload", "tag"),
    [
        (GOOD, "ok"),
        (f"  {GOOD}\n", "ok"),
        (f"{GOOD} {GOOD}", "malformed"),
        (f"{GOOD},{GOOD}", "malformed"),
        (GOOD + "}", "malformed"),
        (GOOD + " tail}", "malformed"),
        (GOOD.replace('"', "'"), "malformed"),
        (GOOD.replace('"1"', "NaN"), "malformed"),
        (f"[{GOOD}]", "malformed"),
        (GOOD + '], "v": [' + GOOD, "malformed"),
        (GOOD + '], "x": [' + GOOD, "malformed"),
        (GOOD.replace('"1"', '{"a": "}"}'), "ok"),
        (GOOD.replace('"1"', "01"), "malformed"),
        ("{}", "no_event_time"),
    ],
)
def test_only_one_strict_object_is_ok(spark, payload, tag):
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    assert decode_calls(df, fields=["crime_id"], with_tag=True).first()["tag"] == tag


@pytest.mark.parametrize(
    ("value", "text"),
    [("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ("90", "90"), ("123456789012345678901234567890.10", "123456789012345678901234567890.10"),
     ('"a: 1.50, \\" b"', 'a: 1.50, " b'), ('{"c": [], "d": 2}', '{"c":[],"d":2}'), ("true", "true"), ("null", None)],
)
def test_numbers_keep_their_text(spark, value, text):
    payload = '{"note": "x: 1, 2", "n": 7.0, "disposition": %s , "crime_id":"3"}' % value
    df = spark.createDataFrame([(payload.encode(),)], "value binary")
    assert tuple(extract_fields(df, ["disposition", "n", "note", "crime_id"]).first()) == (text, "7.0", "x: 1, 2", "3")


def test_date_with_a_final_line_feed_is_null(spark):
    df = spark.createDataFrame([("2026-03-01\n",), ("2026-03-01",)], "t string")
    assert [r[0] for r in df.select(parse_date("t")).collect()] == [None, dt.date(2026, 3, 1)]


ZONED = """
import datetime as dt
from pyspark.sql import SparkSession, functions as F
from callwatch.functions.times import label_udf
from callwatch.plans.common import SPAN_ORIGIN
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
label = label_udf(lambda t: t.strftime("%d %H"))
print("GOT", *spark.range(1).select(F.lit(SPAN_ORIGIN).cast("string"), label(F.lit(SPAN_ORIGIN))).first(), sep="|")
"""


def test_span_and_labels_do_not_follow_the_drivers_zone():
    env = os.environ | {"TZ": "America/Los_Angeles", "PYTHONPATH": os.pathsep.join(sys.path)}
    said = subprocess.run([sys.executable, "-c", ZONED], env=env, capture_output=True, text=True, timeout=120, check=True)
    assert "GOT|2026-03-01 00:00:00|01 00" in said.stdout
