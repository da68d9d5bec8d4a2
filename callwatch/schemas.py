"""Fixed schemas of the call record, the topic envelope, the code lookup and
streaming progress reports."""

from pyspark.sql import types as T

# The fourteen fields of a call record, in publication order.
CALL_FIELDS = [
    "crime_id",
    "original_crime_type_name",
    "report_date",
    "call_date",
    "offense_date",
    "call_time",
    "call_date_time",
    "disposition",
    "address",
    "city",
    "state",
    "agency_id",
    "address_type",
    "common_location",
]

DATE_FIELDS = ["report_date", "call_date", "offense_date"]
EVENT_TIME_FIELD = "call_date_time"

# Typed call record: three dates, one event timestamp, the rest text.
CALL_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DateType()
            if name in DATE_FIELDS
            else T.TimestampType()
            if name == EVENT_TIME_FIELD
            else T.StringType(),
            True,
        )
        for name in CALL_FIELDS
    ]
)

# The same record as raw text, the way the archive and JSON payloads hold it.
CALL_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CALL_FIELDS])

# Envelope of a message read from the topic (the Kafka source's columns).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_KEY = ["topic", "partition", "offset"]

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("disposition_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

_DURATIONS = T.StructType(
    [
        T.StructField(n, T.LongType(), True)
        for n in ["add_batch", "get_batch", "latest_offset", "query_planning", "trigger_execution", "wal_commit"]
    ]
)
_STATE_OPERATOR = T.StructType(
    [
        T.StructField("operator_name", T.StringType(), True),
        T.StructField("num_rows_total", T.LongType(), True),
        T.StructField("num_rows_updated", T.LongType(), True),
        T.StructField("memory_used_bytes", T.LongType(), True),
        T.StructField("num_rows_dropped_by_watermark", T.LongType(), True),
    ]
)
_SOURCE = T.StructType(
    [
        T.StructField("description", T.StringType(), True),
        T.StructField("start_offset", T.StringType(), True),
        T.StructField("end_offset", T.StringType(), True),
        T.StructField("num_input_rows", T.LongType(), True),
        T.StructField("input_rows_per_second", T.DoubleType(), True),
        T.StructField("processed_rows_per_second", T.DoubleType(), True),
    ]
)

# One record per micro-batch, as written by callwatch.streaming.progress.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("config", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("num_input_rows", T.LongType(), True),
        T.StructField("input_rows_per_second", T.DoubleType(), True),
        T.StructField("processed_rows_per_second", T.DoubleType(), True),
        T.StructField("duration_ms", _DURATIONS, True),
        T.StructField("event_time_watermark", T.StringType(), True),
        T.StructField("state_operators", T.ArrayType(_STATE_OPERATOR, True), True),
        T.StructField("sources", T.ArrayType(_SOURCE, True), True),
        T.StructField("sink_description", T.StringType(), True),
    ]
)

SIGNAL_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType(), True),
        T.StructField("n_samples", T.LongType(), True),
        T.StructField("dt", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("origin", T.TimestampType(), True),
    ]
)
SIGNAL_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType(), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)
