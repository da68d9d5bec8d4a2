"""Small file-backed topics for streaming tests: one Parquet file per
micro-batch, with rising modification times so files are read in order."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from callwatch.schemas import CALL_FIELDS

TOPIC = "dispatch.calls-for-service"

ENVELOPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def call_payload(crime_id, event_time, call_type="Traffic Stop", disposition="CLR"):
    """A made-up call, encoded the way the producer writes it."""
    record = {f: None for f in CALL_FIELDS}
    record.update(crime_id=crime_id, original_crime_type_name=call_type, disposition=disposition, call_date_time=event_time)
    return json.dumps(record).encode("utf-8")


def write_batch(folder, index, messages):
    """messages: (partition, offset, producer time, value bytes) tuples."""
    os.makedirs(folder, exist_ok=True)
    rows = {
        "key": [None] * len(messages),
        "value": [m[3] for m in messages],
        "topic": [TOPIC] * len(messages),
        "partition": [m[0] for m in messages],
        "offset": [m[1] for m in messages],
        "timestamp": [m[2].replace(tzinfo=dt.timezone.utc) for m in messages],
        "timestampType": [0] * len(messages),
    }
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(pa.table(rows, schema=ENVELOPE), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))
    return path


def write_lookup(path, pairs):
    pq.write_table(pa.table({"disposition_code": [p[0] for p in pairs], "description": [p[1] for p in pairs]}), path)
