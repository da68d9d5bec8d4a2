"""Streaming jobs, run to completion over the topic dump, against row-by-row
Python versions of the same rules."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from callwatch.plans import stream_jobs as S
from callwatch.streaming import queries as Q
from callwatch.streaming.runner import run_available
from tests import bruteforce as B
from tests.conftest import rows_of

TYPE = "original_crime_type_name"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    msgs = B.load_messages(tables_dir)
    codes = {(r["disposition_code"], r["description"]) for r in pq.read_table(f"{tables_dir}/radio_codes.parquet").to_pylist()}
    return tables_dir, msgs, codes


def _joined(msgs, codes):
    for m in msgs.values():
        f = B.decode(m["value"])
        matches = [d for c, d in codes if f["disposition"] is not None and c == f["disposition"]]
        for d in matches or [None]:
            yield f, d


def _label(t):
    return None if t is None else t.strftime("%Y/%m/%d %H")


def test_enriched_hourly_counts(spark, case):
    tables_dir, msgs, codes = case
    c = collections.Counter((f[TYPE], f["disposition"], d, _label(f["call_date_time"])) for f, d in _joined(msgs, codes))
    want = [(*k, n) for k, n in c.items()]
    assert rows_of(S.enriched_hourly_counts(spark, tables_dir).collect()) == rows_of(want)


def test_stream_call_volume(spark, case):
    tables_dir, msgs, _ = case
    c = collections.Counter(_label(B.decode(m["value"])["call_date_time"]) for m in msgs.values())
    assert rows_of(S.stream_call_volume(spark, tables_dir).collect()) == rows_of(list(c.items()))


def _windows(msgs, size, slide):
    c = collections.Counter()
    for m in msgs.values():
        f = B.decode(m["value"])
        t = f["call_date_time"]
        if t is None:
            continue
        secs = int((t - dt.datetime(1970, 1, 1)).total_seconds() // slide * slide)
        for i in range(size // slide):
            start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs - i * slide)
            if start <= t < start + dt.timedelta(seconds=size):
                c[(start, start + dt.timedelta(seconds=size), f[TYPE])] += 1
    return [(*k, n) for k, n in c.items()]


def test_stream_tumbling(spark, case):
    tables_dir, msgs, _ = case
    assert rows_of(S.stream_tumbling(spark, tables_dir).collect()) == rows_of(_windows(msgs, 3600, 3600))


def test_stream_sliding(spark, case):
    tables_dir, msgs, _ = case
    got = S.stream_sliding(spark, tables_dir).collect()
    assert rows_of(got) == rows_of(_windows(msgs, 3600, 900))


def test_triage_hourly(spark, case):
    tables_dir, msgs, _ = case
    c = collections.Counter((m["timestamp"].replace(minute=0, second=0, microsecond=0), B.tag(m["value"])) for m in msgs.values())
    assert rows_of(S.triage_hourly(spark, tables_dir).collect()) == rows_of([(*k, n) for k, n in c.items()])


def test_stream_append(spark, case):
    tables_dir, msgs, codes = case
    want = [(f[TYPE], f["disposition"], d, f["call_date_time"]) for f, d in _joined(msgs, codes)]
    assert rows_of(S.stream_append(spark, tables_dir).collect()) == rows_of(want)


def test_batch_handler_delivery(spark, case):
    tables_dir, msgs, _ = case
    got = S.batch_handler_delivery(spark, tables_dir).collect()
    assert rows_of([r[:4] for r in got]) == rows_of([(k[0], k[1], k[2], m["value"]) for k, m in msgs.items()])


def test_topic_ingest(spark, case):
    tables_dir, msgs, _ = case
    want = []
    for k, m in msgs.items():
        if B.tag(m["value"]) == "ok":
            want.append((*k, m["timestamp"], *B.decode(m["value"]).values()))
    assert rows_of(S.topic_ingest(spark, tables_dir).collect()) == rows_of(want)


def test_kept_payloads_are_decoded_after_copies_are_removed(spark, case):
    envelopes = S.envelopes(spark, case[0], streaming=True)
    plan = Q.typed_messages(envelopes)._jdf.queryExecution().analyzed().toString()
    assert "from_json" in plan.split("DeduplicateWithinWatermark")[0] and "from_json" not in plan.split("DeduplicateWithinWatermark")[1]


def test_typed_messages_keep_envelope_payload_and_tag(spark, case, tmp_path):
    tables_dir, msgs, _ = case
    typed = Q.typed_messages(S.envelopes(spark, tables_dir, streaming=True))
    name = f"typed_{len(msgs)}"
    run_available(typed, str(tmp_path / "checkpoint"), output_mode="append", sink_format="memory", query_name=name, no_data_batches=False)
    columns = ["topic", "partition", "offset", "timestamp", "key", "value", "tag"]
    want = [(*k, m["timestamp"], m["key"], m["value"], B.tag(m["value"])) for k, m in msgs.items()]
    assert rows_of(spark.table(name).select(columns).collect()) == rows_of(want)


def test_current_calls_upsert(spark, case):
    tables_dir, msgs, codes = case
    descs = collections.defaultdict(set)
    for c, d in codes:
        descs[c].add(d)
    last = {}
    for k, m in sorted(msgs.items(), key=lambda kv: (kv[1]["timestamp"], kv[0][1], kv[0][2])):
        obj = B.parse_object(m["value"])
        if obj is None or B.as_text(obj.get("crime_id")) is None:
            continue
        f = B.decode(m["value"])
        ds = {d for d in descs.get(f["disposition"], set()) if d is not None}
        desc = next(iter(ds)) if len(ds) == 1 and len(descs[f["disposition"]]) == 1 else None
        last[f["crime_id"]] = (f["crime_id"], f[TYPE], f["disposition"], desc, f["call_date_time"], k[1], k[2], m["timestamp"])
    assert rows_of(S.current_calls_upsert(spark, tables_dir).collect()) == rows_of(list(last.values()))


def test_stream_late_dropped_single_batch_drops_nothing(spark, case):
    # One micro-batch: the watermark starts at zero, so no message is late yet.
    tables_dir, msgs, codes = case
    c = collections.Counter()
    for f, d in _joined(msgs, codes):
        t = f["call_date_time"]
        if t is not None:
            start = t.replace(minute=0, second=0, microsecond=0)
            c[(start, start + dt.timedelta(hours=1), _label(start), f[TYPE], f["disposition"], d)] += 1
    want = [(*k, n) for k, n in c.items()]
    assert rows_of(S.stream_late_dropped(spark, tables_dir).collect()) == rows_of(want)
