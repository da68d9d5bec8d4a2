"""Plain-Python versions of the message rules, row by row, used to check the
Spark jobs on small tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from callwatch.schemas import CALL_FIELDS

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?")


def load_messages(tables_dir):
    """Distinct messages keyed by (topic, partition, offset)."""
    table = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    out = {}
    for r in table:
        ts = r["timestamp"]
        if ts is not None and ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        r["timestamp"] = ts
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def text_of(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def parse_object(value):
    """The payload as a dict, or None when it is not exactly one JSON object."""
    text = text_of(value)
    if not text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse_iso(text):
    if text is None or not ISO.fullmatch(text):
        return None
    head, _, frac = text.partition(".")
    try:
        base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return base + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def parse_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


def tag(value):
    if value is None or len(value) == 0:
        return "empty"
    obj = parse_object(value)
    if obj is None:
        return "malformed"
    t = as_text(obj.get("call_date_time"))
    if t is None:
        return "no_event_time"
    return "ok" if parse_iso(t) is not None else "malformed"


def decode(value):
    """The 14 typed fields (all None when not one object)."""
    obj = parse_object(value) or {}
    out = {}
    for f in CALL_FIELDS:
        v = as_text(obj.get(f))
        if f in ("report_date", "call_date", "offense_date"):
            v = parse_date(v)
        elif f == "call_date_time":
            v = parse_iso(v)
        out[f] = v
    return out
