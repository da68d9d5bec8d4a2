"""Topic jobs against row-by-row Python versions of the same rules."""

import re
import collections
import datetime as dt

import pytest

from callwatch.operators.messages import latest_per_key
from callwatch.plans import topic_jobs as T
from tests import bruteforce as B
from tests.conftest import rows_of

TABLES = ["sf001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, B.load_messages(tables_dir)


def test_message_triage(spark, case):
    tables_dir, msgs = case
    got = {(r.topic, r.partition, r.offset): r.tag for r in T.message_triage(spark, tables_dir).collect()}
    want = {k: B.tag(m["value"]) for k, m in msgs.items()}
    assert got == want


def test_json_decode(spark, case):
    tables_dir, msgs = case
    df = T.json_decode(spark, tables_dir)
    got = {(r.topic, r.partition, r.offset): r for r in df.collect()}
    assert set(got) == set(msgs)
    for k, m in msgs.items():
        fields = B.decode(m["value"])
        row = got[k].asDict()
        assert {f: row[f] for f in fields} == fields, k
        assert row["is_corrupt"] == (B.tag(m["value"]) == "malformed")


def test_json_field(spark, case):
    tables_dir, msgs = case
    got = {(r.topic, r.partition, r.offset): (r.crime_id, r.disposition, r.call_date_time_text) for r in T.json_field(spark, tables_dir).collect()}
    want = {}
    for k, m in msgs.items():
        obj = B.parse_object(m["value"]) or {}
        want[k] = tuple(B.as_text(obj.get(f)) for f in ("crime_id", "disposition", "call_date_time"))
    assert got == want


def test_topic_inspect(spark, case):
    tables_dir, msgs = case
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text, r.timestamp) for r in T.topic_inspect(spark, tables_dir).collect()}
    want = {k: (B.text_of(m["key"]), B.text_of(m["value"]), m["timestamp"]) for k, m in msgs.items()}
    assert got == want


def _calls(msgs):
    out = []
    for k, m in msgs.items():
        obj = B.parse_object(m["value"])
        if obj is None or B.as_text(obj.get("crime_id")) is None:
            continue
        out.append((m["timestamp"], k[1], k[2], B.decode(m["value"])))
    return sorted(out, key=lambda x: (x[0], x[1], x[2]))


def test_latest_call_state(spark, case):
    tables_dir, msgs = case
    last, count = {}, collections.Counter()
    for ts, _p, _o, f in _calls(msgs):
        last[f["crime_id"]] = (f, ts)
        count[f["crime_id"]] += 1
    fields = ["original_crime_type_name", "disposition", "call_date_time", "address", "common_location"]
    want = [(cid, *[f[c] for c in fields], ts, count[cid]) for cid, (f, ts) in last.items()]
    assert rows_of(T.latest_call_state(spark, tables_dir).collect()) == rows_of(want)


def test_latest_call_state_decodes_each_payload_once(spark, case):
    plan = T.latest_call_state(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.search(r"\bFilter\b", line)]
    assert "from_json" in plan and filters and not any("from_json" in f for f in filters)


def test_newest_message_wins_with_its_nulls(spark):
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [
        ("a", "CLR", early, 1, 9), ("a", None, late, 0, 1), ("b", "X", early, 0, 2), ("b", "A", early, 1, 0), ("b", "Z", early, 0, 3),
        (None, "CLR", late, 0, 4), (None, None, late, 0, 5), ("", None, early, 0, 6),
    ]
    df = spark.createDataFrame(rows, "k string, disposition string, timestamp timestamp, partition int, offset long")
    want = [("a", None, 0, 1, late, 2), ("b", "A", 1, 0, early, 3), ("", None, 0, 6, early, 1)]
    assert rows_of(latest_per_key(df, "k", ["disposition"]).collect()) == rows_of(want)
    assert rows_of(latest_per_key(df, "k", ["disposition"], count_name=None).collect()) == rows_of([w[:-1] for w in want])
    assert latest_per_key(df.limit(0), "k", ["disposition"]).count() == 0


def test_disposition_history(spark, case):
    tables_dir, msgs = case
    seq = collections.defaultdict(list)
    for _ts, _p, _o, f in _calls(msgs):
        seq[f["crime_id"]].append(f["disposition"])
    want = []
    for cid, ds in seq.items():
        if len(set(ds)) >= 2:
            changes = sum(1 for a, b in zip(ds, ds[1:]) if a != b)
            want.append((cid, len(ds), ds[0], ds[-1], changes))
    assert rows_of(T.disposition_history(spark, tables_dir).collect()) == rows_of(want)


def test_lateness_profile(spark, case):
    tables_dir, msgs = case
    per_hour = {}
    for m in msgs.values():
        et = B.decode(m["value"])["call_date_time"]
        if et is None:
            continue
        delay = (m["timestamp"] - et).total_seconds()
        h = et.replace(minute=0, second=0, microsecond=0)
        n, late, early, worst = per_hour.get(h, (0, 0, 0, None))
        per_hour[h] = (n + 1, late + (delay > 3600), early + (delay < 0), delay if worst is None else max(worst, delay))
    want = [(h, *v) for h, v in per_hour.items()]
    assert rows_of(T.lateness_profile(spark, tables_dir).collect()) == rows_of(want)


def test_lateness_quantiles_within_rank_error(spark, case):
    tables_dir, msgs = case
    delays = sorted(
        (m["timestamp"] - et).total_seconds()
        for m in msgs.values()
        if (et := B.decode(m["value"])["call_date_time"]) is not None
    )
    n = len(delays)
    for r in T.lateness_quantiles(spark, tables_dir).collect():
        lo, hi = (r.quantile - 0.001) * n, (r.quantile + 0.001) * n
        ranks = [i + 1 for i, d in enumerate(delays) if abs(d - r.delay_seconds) < 1e-6]
        assert ranks and any(lo <= k <= hi for k in ranks), (r, ranks[:3], lo, hi)


def test_payloads_are_counted_without_holding_them(spark, case):
    plan = T.duplicate_payloads(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert keys and not any(k.startswith("value#") for found in keys for k in found.split(", ")), keys


def test_duplicate_payload_copies_count_once_per_offset(spark, case):
    tables_dir, msgs = case
    counts = collections.Counter(bytes(m["value"]) for m in msgs.values() if m["value"])
    got = {bytes(r.value): r.copies for r in T.duplicate_payloads(spark, tables_dir).collect()}
    assert got == {v: c for v, c in counts.items() if c >= 2}
