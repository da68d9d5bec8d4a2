"""Streaming transformations over a stream of call messages.

Each function takes a streaming (or batch) DataFrame of topic envelopes and
returns the query's result frame; ``callwatch.streaming.runner`` starts it.
Copies of a message (same topic, partition and offset) count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwatch.functions.payloads import decode_calls
from callwatch.functions.times import HOUR_LABEL_PATTERN, time_label
from callwatch.operators import calls as C
from callwatch.operators.joins import enrich
from callwatch.operators.messages import latest_per_key, tag_counts_per_hour
from callwatch.schemas import CALL_FIELDS, MESSAGE_KEY
from callwatch.sources.topic import ARRIVAL_DELAY, one_per_message
from callwatch.sources.lookup import single_descriptions

TYPE = "original_crime_type_name"
EVENT_TIME = "call_date_time"
POSITION = ["topic", "partition", "offset", "timestamp"]


def decoded(
    envelopes: DataFrame,
    fields: list[str],
    keep: list[str] | None = None,
    with_tag: bool = False,
    event_watermark: str | None = None,
    dedup_delay: str = ARRIVAL_DELAY,
    dedup: bool = True,
) -> DataFrame:
    """Distinct messages decoded into ``fields``.

    Spark allows one watermark per chain of stateful operators, so copies
    are removed in one of two ways on a stream:

    * without ``event_watermark``: under a watermark on the time of arrival, so
      dedup state stays bounded and no message is ever too late;
    * with ``event_watermark``: exactly, before the event-time watermark on
      call_date_time is declared, so that late messages still count. This
      dedup state holds one key per message; pass ``dedup=False`` for a Kafka
      source, where a (topic, partition, offset) cannot occur twice.
    """
    keep = list(keep or [])
    out = [*keep, *fields, *(["tag"] if with_tag else [])]
    if not envelopes.isStreaming:
        calls = decode_calls(envelopes, fields=fields, keep=list(dict.fromkeys(keep + MESSAGE_KEY)), with_tag=with_tag)
        return (calls.distinct() if dedup else calls).select(*out)
    inner_keep = list(dict.fromkeys(keep + MESSAGE_KEY + ["timestamp"]))
    if dedup and not event_watermark and "value" in keep:
        # The payload is kept anyway: decoded after the shuffle that finds copies, its fields do not travel beside it.
        distinct = one_per_message(envelopes.select(*inner_keep), dedup_delay)
        return decode_calls(distinct, fields=fields, keep=keep, with_tag=with_tag).select(*out)
    inner_fields = list(dict.fromkeys(fields + ([EVENT_TIME] if event_watermark else [])))
    calls = decode_calls(envelopes, fields=inner_fields, keep=inner_keep, with_tag=with_tag)
    if event_watermark:
        if dedup:
            calls = calls.dropDuplicates(MESSAGE_KEY)
        calls = calls.withWatermark(EVENT_TIME, event_watermark)
    elif dedup:
        calls = one_per_message(calls, dedup_delay)
    return calls.select(*out)


def enriched_hourly_counts(envelopes: DataFrame, lookup: DataFrame, watermark: str = "60 minutes", dedup: bool = True) -> DataFrame:
    """Calls per type, disposition, description and event-hour label.

    Messages are left-joined to the lookup (stream-static, stateless) and
    counted under a 60-minute event-time watermark. The hour is a label, so
    late messages still count and groups are never evicted (as in a batch
    run); ``late_dropped_hourly_counts`` is the bounded-state variant.
    Broken messages count in the all-null group. ``dedup=False`` skips
    removing copies (for sources that cannot hold any, such as Kafka).
    """
    calls = decoded(envelopes, [TYPE, "disposition", EVENT_TIME], event_watermark=watermark, dedup=dedup)
    joined = enrich(calls, lookup, how="left")
    return C.hourly_counts(joined, by=[TYPE, "disposition", "description"], time_col=EVENT_TIME)


def late_dropped_hourly_counts(envelopes: DataFrame, lookup: DataFrame, watermark: str = "60 minutes") -> DataFrame:
    """Hourly counts per type, disposition and description keyed on the
    event-time window: messages later than the watermark are dropped and
    finished hours are evicted from state, which stays bounded. Copies are
    removed under the same event-time watermark, so their state is bounded
    too; messages without an event time belong to no window and are left out.
    """
    calls = decode_calls(envelopes, fields=[TYPE, "disposition", EVENT_TIME], keep=MESSAGE_KEY).filter(
        F.col(EVENT_TIME).isNotNull()
    )
    if calls.isStreaming:
        calls = calls.withWatermark(EVENT_TIME, watermark).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    else:
        calls = calls.dropDuplicates(MESSAGE_KEY)
    joined = enrich(calls, lookup, how="left")
    counted = joined.groupBy(F.window(EVENT_TIME, "1 hour").alias("w"), TYPE, "disposition", "description").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        time_label(F.col("w.start"), HOUR_LABEL_PATTERN).alias("call_date_hour"),
        TYPE,
        "disposition",
        "description",
        "count",
    )


def type_window_counts(
    envelopes: DataFrame, size_seconds: int = 3600, slide_seconds: int | None = None, watermark: str = "60 minutes", dedup: bool = True
) -> DataFrame:
    """Calls of each type per event-time window (tumbling, or sliding when
    ``slide_seconds`` is given), late messages still counted."""
    calls = decoded(envelopes, [TYPE, EVENT_TIME], event_watermark=watermark, dedup=dedup)
    return C.window_label_counts(calls, size_seconds, slide_seconds, by=[TYPE], time_col=EVENT_TIME)


#: Time frames by name, with the date-time pattern of their labels.
FRAMES = {"hour": HOUR_LABEL_PATTERN, "day": "yyyy/MM/dd", "month": "yyyy/MM"}


def frame_counts(
    envelopes: DataFrame, frames: Mapping[str, str] = FRAMES, watermark: str = "60 minutes", dedup: bool = True
) -> DataFrame:
    """Calls of each type in every time frame (``frame``, ``label``), late messages still counted.

    One running count serves all frames; ``with_frame_totals`` adds the calls of a frame as a
    whole to its table. Messages without an event time are left out."""
    calls = decoded(envelopes, [TYPE, EVENT_TIME], event_watermark=watermark, dedup=dedup).filter(F.col(EVENT_TIME).isNotNull())
    labels = [F.struct(F.lit(name).alias("frame"), time_label(F.col(EVENT_TIME), pattern).alias("label")) for name, pattern in frames.items()]
    return calls.select(TYPE, F.inline(F.array(*labels))).groupBy("frame", "label", TYPE).agg(F.count(F.lit(1)).alias("calls"))


def with_frame_totals(counts: DataFrame) -> DataFrame:
    """The table of ``frame_counts`` with ``frame_calls``, all calls of the frame.

    Both numbers come from the same rows, so they agree at any moment of the stream."""
    totals = counts.groupBy("frame", "label").agg(F.sum("calls").alias("frame_calls"))
    return counts.join(totals, ["frame", "label"]).select("frame", "label", TYPE, "calls", "frame_calls")


def hour_label_counts(envelopes: DataFrame, watermark: str = "60 minutes", dedup: bool = True) -> DataFrame:
    """Messages per event-hour label (null label for messages without an
    event time, broken ones included), late messages still counted."""
    calls = decoded(envelopes, [EVENT_TIME], event_watermark=watermark, dedup=dedup)
    return C.hourly_counts(calls, by=[], time_col=EVENT_TIME)


def triage_per_hour(envelopes: DataFrame) -> DataFrame:
    """Messages per producer hour and triage tag."""
    return tag_counts_per_hour(decoded(envelopes, [], keep=["timestamp"], with_tag=True))


def enriched_calls(envelopes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every message joined to its disposition description, unaggregated."""
    calls = decoded(envelopes, [TYPE, "disposition", EVENT_TIME])
    return enrich(calls, lookup, how="left").select(TYPE, "disposition", "description", EVENT_TIME)


def typed_messages(envelopes: DataFrame) -> DataFrame:
    """Envelope, raw value, the 14 typed call fields and the triage tag."""
    return decoded(envelopes, CALL_FIELDS, keep=["key", "value", *POSITION, "timestampType"], with_tag=True)


def newest_per_call(batch: DataFrame, lookup: DataFrame) -> DataFrame:
    """Within one batch of decoded messages: each call's newest message, with
    the description of its code when the code has exactly one."""
    fields = [TYPE, "disposition", EVENT_TIME]
    latest = latest_per_key(batch, "crime_id", fields, count_name=None)
    from callwatch.operators.joins import bounded_broadcast

    desc = bounded_broadcast(single_descriptions(lookup).withColumnRenamed("disposition_code", "disposition"))
    return latest.join(desc, "disposition", "left").select(
        "crime_id", TYPE, "disposition", "description", EVENT_TIME, "partition", "offset", "updated_at"
    )
