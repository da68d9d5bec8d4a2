"""Derive metadata and plain-text records from archived web responses.

Records are read from and written to WARC files with Spark's text source, whose
custom line separator splits files between records; nothing passes through one
task as a whole. Every derived record names the response it came from
(``WARC-Refers-To``) and keeps its headers and digests. Identifiers follow from the
source's identifier, so a task that runs again writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from callwatch.llm.html import visible_text

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.0"

RECORD = StructType([
    StructField("record_type", StringType()),
    StructField("record_id", StringType()),
    StructField("refers_to", StringType()),
    StructField("target_uri", StringType()),
    StructField("date", StringType()),
    StructField("content_type", StringType()),
    StructField("payload_digest", StringType()),
    StructField("source_block_digest", StringType()),
    StructField("block_digest", StringType()),
    StructField("source_headers", MapType(StringType(), StringType())),
    StructField("content", StringType()),
    StructField("content_length", LongType()),
])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files (plain or gzipped) as a column ``record`` of bytes."""
    split = spark.read.option("lineSep", RECORD_END + VERSION + "\r\n").text(path)
    # Bytes from here on: records may be in any encoding. Only a file's first record still has its version line.
    version = F.encode(F.lit(f"{VERSION}\r\n"), "UTF-8")
    value, size = F.col("value").cast("binary"), len(VERSION) + 2
    record = F.when(F.substring(value, 1, size) == version, value).otherwise(F.concat(version, value))
    return split.select(record.alias("record"))


def _head(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (continuation lines joined) and the rest of a record or HTTP message."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *more = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = (line.partition(":") for line in more if ":" in line)
    return first, {name.strip(): value.strip() for name, _, value in pairs}, rest


def _get(headers: dict[str, str], name: str) -> str | None:
    return next((v for k, v in headers.items() if k.lower() == name.lower()), None)


def _decoded(body: bytes, content_type: str) -> str:
    """Text in the encoding that the header names, or else the page itself; UTF-8 if neither does."""
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type + body[:1024].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The metadata and (for HTML and plain text) conversion record of one response; none for other records."""
    _, source, block = _head(record or b"")
    if (_get(source, "WARC-Type") or "").lower() != "response":
        return []
    length = _get(source, "Content-Length") or ""
    status, http, body = _head(block[: int(length)] if length.isdigit() else block)
    content_type = (_get(http, "Content-Type") or "").lower()
    metadata = {"http_status": status, "http_headers": http, "payload_bytes": len(body)}
    contents = [("metadata", "application/json", json.dumps(metadata, ensure_ascii=False, sort_keys=True))]
    if "html" in content_type:
        contents.append(("conversion", "text/plain", visible_text(_decoded(body, content_type))))
    elif content_type.startswith("text/plain"):
        contents.append(("conversion", "text/plain", _decoded(body, content_type)))
    identifier = _get(source, "WARC-Record-ID")
    shared = {
        "refers_to": identifier, "target_uri": _get(source, "WARC-Target-URI"), "date": _get(source, "WARC-Date"),
        "payload_digest": _get(source, "WARC-Payload-Digest"), "source_block_digest": _get(source, "WARC-Block-Digest"),
        "source_headers": source,
    }
    found = []
    for kind, media_type, content in contents:
        data = content.encode("utf-8", "replace")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        origin = identifier or hashlib.sha1(record).hexdigest()
        found.append(shared | {
            "record_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>",
            "content_type": media_type, "block_digest": f"sha1:{digest}", "content": content, "content_length": len(data),
        })
    return found


def derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """The derived records of all responses in a column of record bytes.

    A response gives a metadata record and, if it holds HTML or plain text, a
    conversion record. Nulls, broken records and other record types give none; a
    response that occurs twice gives its records twice, with equal identifiers.
    """
    schema = pa.schema([
        (f.name, pa.map_(pa.string(), pa.string()) if f.name == "source_headers" else pa.int64() if f.name == "content_length" else pa.string())
        for f in RECORD
    ])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                found = [x for r in batch.column(0).slice(i, 200) for x in derive(r.as_py())]
                rows = [x | {"source_headers": list(x["source_headers"].items())} for x in found]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return records.select(F.col(record).cast("binary")).mapInArrow(convert, RECORD)


def write_records(derived: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files, one per task.

    The headers of the response that a record came from follow its own as ``X-Source-``
    ones, digests included."""
    headers = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length",
    }
    own = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers.items()]
    source = F.transform(F.map_entries("source_headers"), lambda h: F.concat(F.lit("X-Source-"), h["key"], F.lit(": "), h["value"]))
    text = F.concat(F.concat_ws("\r\n", F.lit(VERSION), *own, source), F.lit(RECORD_END), "content")
    derived.select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", compression).text(path)
