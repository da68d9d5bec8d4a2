"""Analyses of decoded call messages and of the topic itself.

Message frames carry the envelope position (topic, partition, offset) and
producer ``timestamp`` next to decoded call fields. "Newer" always means a
greater (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwatch.schemas import MESSAGE_KEY

ORDER = ["timestamp", "partition", "offset"]


def latest_per_key(df: DataFrame, key: str, fields: list[str], count_name: str | None = "messages") -> DataFrame:
    """The newest message per key: all ``fields`` come from that one message,
    nulls included, with ``updated_at`` its producer time. An aggregate with
    map-side combine, so a key holding many messages does not skew.

    Messages without a key are left out by their count, after grouping: Spark would
    move a filter on the key below the decoding and decode every payload twice."""
    # The order comes first, so the greatest struct is the newest message.
    newest = F.max(F.struct(*ORDER, *fields)).alias("__last")
    out = df.groupBy(key).agg(newest, F.count(key).alias("__messages")).filter(F.col("__messages") > 0)
    cols = [F.col(key)] + [F.col("__last")[c].alias(c) for c in fields]
    cols += [F.col("__last")["partition"].alias("partition"), F.col("__last")["offset"].alias("offset")]
    cols.append(F.col("__last")["timestamp"].alias("updated_at"))
    if count_name:
        cols.append(F.col("__messages").alias(count_name))
    return out.select(*cols)


def _segments(df: DataFrame, key: str, value: str, partitions: int) -> DataFrame:
    """Ordered runs of each key, one per Arrow batch that holds it.

    Rows are range-partitioned on (key, timestamp, partition, offset): the
    sampled ranges split a key holding very many messages over several
    tasks, so no task receives a whole hot key. Each task scans its sorted
    rows in Arrow batches and emits, per key, its first and last value and
    the value changes between consecutive rows it holds.
    """
    import pandas as pd

    cols = [key, value, *ORDER]

    def scan(batches):
        # A key that goes on in the next batch gives a run in each.
        for pdf in batches:
            if not pdf.empty:
                yield _summarise(pdf)

    def _summarise(pdf):
        vals = pdf[value]
        prev = vals.shift(1)
        same_key = pdf[key].eq(pdf[key].shift(1))
        both_null = vals.isna() & prev.isna()
        differs = same_key & ~both_null & ~(vals == prev).fillna(False)
        groups = pdf.assign(__c=differs.astype("int64")).groupby(key, sort=False)
        firsts = groups.head(1).set_index(key)
        lasts = groups.tail(1).set_index(key)
        out = pd.DataFrame({"n": groups["__c"].size(), "changes": groups["__c"].sum()})
        out["first_value"] = firsts[value]
        out["last_value"] = lasts[value]
        for c in ORDER:
            out[f"start_{c}"] = firsts[c]
        out = out.reset_index()
        return out.astype({"first_value": object, "last_value": object})

    schema = (
        f"`{key}` string, n long, changes long, first_value string, last_value string, "
        "start_timestamp timestamp, start_partition int, start_offset long"
    )
    ordered = df.select(*cols).repartitionByRange(partitions, *[F.col(c) for c in [key, *ORDER]]).sortWithinPartitions(key, *ORDER)
    return ordered.mapInPandas(scan, schema)


def value_history(df: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Keys whose messages hold two or more distinct values of ``value``
    (null counts as a value): message count, first and last value, and the
    number of changes between consecutive messages.

    An ordered scan over range partitions summarises each run of a key; a window over the runs of one
    key adds the changes where runs meet. A key holds two distinct values
    exactly when it has at least one change.
    """
    base = df.filter(F.col(key).isNotNull()).select(key, value, *ORDER)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = _segments(base, key, value, n)
    start = F.struct("start_timestamp", "start_partition", "start_offset")
    w = Window.partitionBy(key).orderBy("start_timestamp", "start_partition", "start_offset")
    prev_last = F.lag(F.struct(F.col("last_value").alias("v")), 1).over(w)
    meets = (prev_last.isNotNull() & ~prev_last["v"].eqNullSafe(F.col("first_value"))).cast("long")
    return (
        runs.withColumn("__meet", meets)
        .groupBy(key)
        .agg(
            F.sum("n").alias("messages"),
            F.min_by(F.struct(F.col("first_value").alias("v")), start)["v"].alias(f"first_{value}"),
            F.max_by(F.struct(F.col("last_value").alias("v")), start)["v"].alias(f"last_{value}"),
            (F.sum("changes") + F.sum("__meet")).alias("changes"),
        )
        .filter(F.col("changes") >= 1)
    )


def delay_seconds(event_time: str = "call_date_time") -> Column:
    """Producer time minus event time, in seconds (negative when early)."""
    return (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)


def lateness_profile(df: DataFrame, event_time: str = "call_date_time", late_after_seconds: int = 3600) -> DataFrame:
    """Per event hour: messages, messages later than the threshold, early
    messages and the worst delay, to choose a watermark."""
    d = delay_seconds(event_time)
    return (
        df.filter(F.col(event_time).isNotNull())
        .select(F.date_trunc("hour", F.col(event_time)).alias("hour_start"), d.alias("delay"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum((F.col("delay") > late_after_seconds).cast("long")).alias("late_messages"),
            F.sum((F.col("delay") < 0).cast("long")).alias("early_messages"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def lateness_quantiles(
    df: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), event_time: str = "call_date_time", accuracy: int = 20000
) -> DataFrame:
    """Approximate delay quantiles over all messages with an event time, from
    mergeable sketches (rank error about 1/accuracy); each answer is a delay
    some message has."""
    q = F.percentile_approx(delay_seconds(event_time), list(quantiles), accuracy)
    return (
        df.filter(F.col(event_time).isNotNull())
        .agg(q.alias("d"))
        .select(F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("d").alias("delay_seconds"))).alias("z"))
        .select(F.col("z.quantile").alias("quantile"), F.col("z.delay_seconds").cast("double").alias("delay_seconds"))
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (exact bytes) held by two or more messages, with how often and
    the span of producer times. Rows alike in position, time and payload are one message.

    Messages are counted by the SHA-256 of their payload, so that tasks hold digests
    instead of payloads; each repeated payload is then taken from its first message."""
    told = messages.filter(F.col("value").isNotNull() & (F.length("value") > 0)).withColumn("digest", F.unhex(F.sha2("value", 256)))
    repeated = (
        told.select(*MESSAGE_KEY, "timestamp", "digest")
        .distinct()
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") >= 2)
    )
    first = told.select(F.col("digest").alias("of"), "value", "timestamp")
    found = repeated.join(first, (F.col("digest") == F.col("of")) & F.col("first_timestamp").eqNullSafe(F.col("timestamp")))
    return found.dropDuplicates(["digest"]).select("value", "copies", "first_timestamp", "last_timestamp")


def partition_summary(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct offsets, offset range, gaps
    inside it, rows stored more than once and the producer-time span."""
    return (
        envelopes.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            (F.col("rows") - F.col("messages")).alias("repeated_rows"),
            "first_timestamp",
            "last_timestamp",
        )
    )


def tag_counts_per_hour(tagged: DataFrame) -> DataFrame:
    """Messages per producer hour and triage tag."""
    return (
        tagged.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour_start"), "tag")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
