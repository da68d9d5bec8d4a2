"""Publishing, replaying and planning over the topic."""

import collections
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from callwatch.plans import archive_jobs as A
from callwatch.plans import topic_jobs as T
from callwatch.plans.common import envelopes, lookup
from callwatch.schemas import CALL_FIELDS
from callwatch.sources.topic import from_offsets
from callwatch.streaming import queries as Q


def test_published_values_decode_to_the_archive_rows(spark, sf001):
    published = A.topic_publish(spark, sf001).collect()
    assert all(r.key is None and r.topic == "dispatch.calls-for-service" for r in published)
    decoded = collections.Counter(tuple(json.loads(bytes(r.value).decode("utf-8"))[f] for f in CALL_FIELDS) for r in published)
    archive = collections.Counter(tuple(r[f] for f in CALL_FIELDS) for r in pq.read_table(f"{sf001}/call_archive.parquet").to_pylist())
    assert decoded == archive
    assert all(list(json.loads(bytes(r.value).decode("utf-8"))) == CALL_FIELDS for r in published[:50])


def test_replay_from_offsets(spark, sf001):
    msgs = {(r["partition"], r["offset"]) for r in pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()}
    got = {(r.partition, r.offset) for r in T.topic_replay(spark, sf001, {0: 1000}).collect()}
    assert got == {(p, o) for p, o in msgs if p != 0 or o >= 1000}
    only_one = {(r.partition, r.offset) for r in T.topic_replay(spark, sf001, {1: 5000}).collect()}
    assert only_one == {(p, o) for p, o in msgs if p != 1 or o >= 5000}


def test_replay_filter_reaches_the_scan(spark, sf001):
    plan = envelopes(spark, sf001).filter(from_offsets({0: 10, 1: 20}))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "offset" in plan.split("PushedFilters")[1][:400]


def test_flagship_plan_broadcasts_lookup_and_stays_in_the_jvm(spark, sf001):
    counts = Q.enriched_hourly_counts(envelopes(spark, sf001), lookup(spark, sf001))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in scan or "struct<value:binary" in scan


def test_every_triage_tag_is_counted_once(spark, sf001):
    tags = T.message_triage(spark, sf001)
    assert tags.count() == tags.select("topic", "partition", "offset").distinct().count()
    assert {r.tag for r in tags.select("tag").distinct().collect()} <= {"ok", "empty", "malformed", "no_event_time"}
    per_hour = T.triage_counts(spark, sf001).agg(F.sum("messages")).first()[0]
    assert per_hour == tags.count()
