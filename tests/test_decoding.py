"""Payload decoding, triage tags, time parsing and encoding on hand-made
payloads (all made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from callwatch.functions.payloads import decode_calls, encode_calls, extract_fields
from callwatch.functions.text import fold_type, is_blank
from callwatch.functions.times import hour_label, parse_date, parse_event_time
from callwatch.schemas import CALL_FIELDS, CALL_TEXT_SCHEMA

GOOD = b'{"crime_id": "7", "original_crime_type_name": "Fire", "call_date_time": "2026-03-04T13:45:00.000", "disposition": "CLR"}'
PAYLOADS = [
    ("ok", GOOD, "ok"),
    ("number_code", b'{"crime_id": "8", "disposition": 90, "call_date_time": "2026-03-04T10:59:59.999999", "extra": 1}', "ok"),
    ("broken", b'{"crime_id": "9", "call_date_time": "2026-03-04T13:4', "malformed"),
    ("twice", json.dumps(GOOD.decode()).encode(), "malformed"),
    ("array", b"[" + GOOD + b"]", "malformed"),
    ("trailing", GOOD + b" tail", "malformed"),
    ("literal", b"null", "malformed"),
    ("bad_time", b'{"crime_id": "10", "call_date_time": "03/04/2026 13:45"}', "malformed"),
    ("numeric_time", b'{"crime_id": "11", "call_date_time": 20260304134500}', "malformed"),
    ("empty_object", b"{}", "no_event_time"),
    ("upper_keys", b'{"CRIME_ID": "12", "CALL_DATE_TIME": "2026-03-04T13:45:00.000"}', "no_event_time"),
    ("null_time", b'{"crime_id": "13", "call_date_time": null}', "no_event_time"),
    ("zero_bytes", b"", "empty"),
    ("null", None, "empty"),
    ("bad_utf8", b'{"crime_id": "14\xff", "call_date_time": "2026-03-04T13:45:00"}', "ok"),
    ("spaces", b'  \n' + GOOD + b'\n ', "ok"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(n, v) for n, _v, _t in PAYLOADS for v in [_v]], "name string, value binary")
    return {r.name: r for r in decode_calls(df, keep=["name"], with_tag=True).collect()}


@pytest.mark.parametrize("name,tag", [(n, t) for n, _v, t in PAYLOADS])
def test_tags(decoded, name, tag):
    assert decoded[name].tag == tag


def test_fields(decoded):
    ok = decoded["ok"]
    assert (ok.crime_id, ok.original_crime_type_name, ok.disposition) == ("7", "Fire", "CLR")
    assert ok.call_date_time == dt.datetime(2026, 3, 4, 13, 45)
    assert decoded["number_code"].disposition == "90"
    assert decoded["number_code"].call_date_time == dt.datetime(2026, 3, 4, 10, 59, 59, 999999)
    assert decoded["bad_utf8"].crime_id == "14�"
    for name in ["broken", "twice", "array", "trailing", "literal", "upper_keys", "zero_bytes", "null"]:
        assert all(decoded[name][f] is None for f in CALL_FIELDS), name
    assert decoded["bad_time"].crime_id == "10" and decoded["bad_time"].call_date_time is None


def test_json_fields_without_schema(spark):
    df = spark.createDataFrame([(GOOD,), (b'{"crime_id": 5, "disposition": null}',), (b"[1]",)], "value binary")
    rows = extract_fields(df, ["crime_id", "disposition", "call_date_time"]).collect()
    assert [tuple(r) for r in rows] == [("7", "CLR", "2026-03-04T13:45:00.000"), ("5", None, None), (None, None, None)]


@pytest.mark.parametrize(
    "text,compact,expected",
    [
        ("2026-03-04T13:45:00.000", True, dt.datetime(2026, 3, 4, 13, 45)),
        ("2026-03-04T13:45:00", True, dt.datetime(2026, 3, 4, 13, 45)),
        ("2026-03-04T13:45:00.5", True, dt.datetime(2026, 3, 4, 13, 45, 0, 500000)),
        ("2026-03-04T23:59:59.999999", True, dt.datetime(2026, 3, 4, 23, 59, 59, 999999)),
        ("2026-03-04T13:45:00.1234567", True, None),
        ("2026-02-30T10:00:00", True, None),
        ("2026-03-04T24:00:00", True, None),
        ("20260304134500", True, dt.datetime(2026, 3, 4, 13, 45)),
        ("20260304134500", False, None),
        ("20260230134500", True, None),
        ("03/04/2026 13:45", True, None),
        (" 2026-03-04T13:45:00", True, None),
        (None, True, None),
    ],
)
def test_event_time(spark, text, compact, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t"), compact).alias("x")).first().x
    assert got == expected


def test_dates_hour_labels_and_text_rules(spark):
    df = spark.createDataFrame(
        [("2026-03-04", "2026-03-04T10:59:59.999999", " Traffic  Stop ", "  "), ("2026-03-04T00:00:00.000", "2026-03-04T11:00:00", "TRAFFIC\\tSTOP", ""), ("2026-3-4", None, None, "x")],
        "d string, t string, k string, b string",
    )
    rows = df.select(
        parse_date(F.col("d")).alias("d"),
        hour_label(parse_event_time(F.col("t"))).alias("h"),
        fold_type(F.col("k")).alias("k"),
        is_blank(F.col("b")).alias("b"),
    ).collect()
    assert [r.d for r in rows] == [dt.date(2026, 3, 4), dt.date(2026, 3, 4), None]
    assert [r.h for r in rows] == ["2026/03/04 10", "2026/03/04 11", None]
    assert rows[0].k == "traffic stop" and rows[2].k is None
    assert [r.b for r in rows] == [True, True, False]


def test_encode_round_trip(spark):
    record = {f: None for f in CALL_FIELDS}
    record.update(crime_id="1", address="Calle Peñasco \\ Upland Dr", common_location="  two  spaces ")
    df = spark.createDataFrame([tuple(record[f] for f in CALL_FIELDS)], CALL_TEXT_SCHEMA)
    value = df.select(encode_calls(df).alias("v")).first().v
    assert json.loads(bytes(value).decode("utf-8")) == record


def test_jsonl_files_read_as_a_stream(spark, tmp_path):
    from callwatch.sources.archive import read_jsonl
    from callwatch.streaming.runner import run_available

    folder = tmp_path / "lines"
    folder.mkdir()
    # Made-up call lines; the last one is broken on purpose.
    (folder / "a.json").write_text(GOOD.decode() + "\n" + '{"crime_id": "20", "call_date": "2026-03-05"}\n' + '{"crime_id": \n')
    stream = read_jsonl(spark, str(folder), streaming=True)
    run_available(stream, str(tmp_path / "cp"), output_mode="append", sink_format="memory", query_name="jsonl_lines")
    rows = {r.crime_id: r for r in spark.sql("SELECT * FROM jsonl_lines").collect()}
    assert rows["7"].call_date_time == dt.datetime(2026, 3, 4, 13, 45)
    assert rows["20"].call_date == dt.date(2026, 3, 5)
    assert None in rows and len(rows) == 3


def test_payload_text_and_event_time_are_computed_once(spark):
    df = spark.range(1).select(F.col("id").cast("string").cast("binary").alias("value"))
    plan = decode_calls(df, fields=["call_date_time"], with_tag=True)._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("makeValid"), plan.count("gettimestamp")) == (1, 1)
