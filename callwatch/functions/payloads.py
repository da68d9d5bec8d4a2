"""Decoding and encoding of call messages.

A payload is read as UTF-8 with invalid bytes replaced by U+FFFD, then parsed
as one JSON object whose field names must match exactly. JSON numbers in text
fields keep their text. Anything that is not one object decodes to nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwatch.functions.times import parse_date, parse_event_time
from callwatch.schemas import CALL_FIELDS, DATE_FIELDS, EVENT_TIME_FIELD

# Message tags, in the order they are decided.
TAG_EMPTY = "empty"
TAG_MALFORMED = "malformed"
TAG_NO_EVENT_TIME = "no_event_time"
TAG_OK = "ok"


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as text: UTF-8, invalid sequences replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _wrapped_schema(fields: list[str]) -> T.StructType:
    found = T.StructType([T.StructField(n, T.StringType(), True) for n in fields] or [T.StructField("_", T.StringType(), True)])
    return T.StructType([T.StructField("v", T.ArrayType(found), True), T.StructField("end", T.StringType(), True)])


_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON text up to the next number of the outer object: strings, inner objects and arrays, and whatever else is no number.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INNER = rf'[^\[\]{{}}"]++|{_STRING}'
for _depth in range(4):  # inner objects and arrays may hold others, so many levels deep
    _INNER = rf'[^\[\]{{}}"]++|{_STRING}|[\[{{](?:{_INNER})*+[\]}}]'
_NO_NUMBER = rf'(?:{_STRING}|:\s*+[\[{{](?:{_INNER})*+[\]}}]|:|[^":\d-]++)*+'
_NUMBER = rf'(?:{_STRING}|:\s*+[\[{{](?:[^\[\]{{}}"]++|{_STRING})*+[\]}}]|:|[^":\d-]++)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def _quoted_numbers(text: Column) -> Column:
    """Numbers of the outer object as strings: the parser would write 1.50 as 1.5."""
    quoted = F.regexp_replace(text, rf"(?s)\G({_NO_NUMBER})({_NUMBER})(?=\s*[,}}])", '$1"$2"')
    return F.when(text.rlike(r'":\s*-?\d'), quoted).otherwise(text)


def _one_value(text: Column) -> Column:
    """False for text like ``{..}], "x": [{..}``, which is whole only inside an array."""
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":"1"}')), "end string", _STRICT_JSON)["end"] == "1"
    return (F.instr(text, "}") == F.length(F.rtrim(text))) | whole


def parse_object(text: Column, fields: list[str]) -> tuple[Column, Column]:
    """Parse ``text`` as one JSON object, taking only ``fields`` as text.

    Returns (struct of the fields, is_object flag). Only the named fields are
    materialised, so the parser skips the rest. ``is_object`` is false for
    broken JSON, a JSON string, array or literal, and text with anything but
    white space around the object. The parser stops after a complete value, so the
    text is put inside a larger object whose last field must still be there.
    """
    whole = F.concat(F.lit('{"v":['), _quoted_numbers(text), F.lit('],"end":"1"}'))
    parsed = F.from_json(whole, _wrapped_schema(fields), _STRICT_JSON)
    is_object = (parsed["end"] == "1") & (F.size(parsed["v"]) == 1) & text.rlike(r"(?s)^\s*\{.*\}\s*\z") & _one_value(text)
    return F.get(parsed["v"], F.lit(0)), F.coalesce(is_object, F.lit(False))


def decode_calls(
    df: DataFrame,
    value: str = "value",
    fields: list[str] | None = None,
    keep: list[str] | None = None,
    with_tag: bool = False,
    accept_compact_time: bool = False,
) -> DataFrame:
    """Decode the payload column into typed call fields.

    ``fields`` picks the call fields to produce (all fourteen by default);
    ``keep`` lists input columns to carry along. Dates become DATE, the event
    time TIMESTAMP (null when missing or unreadable); text is unchanged.
    With ``with_tag`` a ``tag`` column says ok, empty, malformed or
    no_event_time. Rows are neither dropped nor added.
    """
    fields = list(fields or CALL_FIELDS)
    parse_fields = list(fields)
    if with_tag and EVENT_TIME_FIELD not in parse_fields:
        parse_fields.append(EVENT_TIME_FIELD)
    keep = list(keep) if keep is not None else []
    # The text is a column of its own, as the parser and its checks all read it; so is the event time, which the tag needs too.
    texts = df.select(*[F.col(c) for c in keep], F.col(value).alias("__value"), payload_text(value).alias("__text"))
    parsed, is_object = parse_object(F.col("__text"), parse_fields)
    staged = texts.select(*[F.col(c) for c in keep], "__value", parsed.alias("__p"), is_object.alias("__obj"))

    def raw(name: str) -> Column:
        return F.when(F.col("__obj"), F.col("__p")[name])

    if EVENT_TIME_FIELD in parse_fields:
        staged = staged.select("*", parse_event_time(raw(EVENT_TIME_FIELD), accept_compact=accept_compact_time).alias("__time"))
    out = []
    for name in fields:
        if name in DATE_FIELDS:
            out.append(parse_date(raw(name)).alias(name))
        elif name == EVENT_TIME_FIELD:
            out.append(F.col("__time").alias(name))
        else:
            out.append(raw(name).alias(name))
    if with_tag:
        tag = (
            F.when(F.col("__value").isNull() | (F.length(F.col("__value")) == 0), F.lit(TAG_EMPTY))
            .when(~F.col("__obj"), F.lit(TAG_MALFORMED))
            .when(raw(EVENT_TIME_FIELD).isNull(), F.lit(TAG_NO_EVENT_TIME))
            .when(F.col("__time").isNull(), F.lit(TAG_MALFORMED))
            .otherwise(F.lit(TAG_OK))
        )
        out.append(tag.alias("tag"))
    return staged.select(*[F.col(c) for c in keep], *out)


def extract_fields(df: DataFrame, names: list[str], value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Schema-free pull of top-level fields as raw text: a string gives its
    text, a number its literal, null or a missing field null; every field is
    null when the payload is not one JSON object. No type conversion."""
    keep = list(keep) if keep is not None else []
    parsed, is_object = parse_object(payload_text(value), names)
    return df.select(*keep, *[F.when(is_object, parsed[n]).alias(n) for n in names])


def encode_calls(df: DataFrame, fields: list[str] | None = None) -> Column:
    """One UTF-8 JSON object per row with exactly ``fields`` (nulls written as
    JSON null), as bytes: the message value a producer publishes."""
    fields = list(fields or CALL_FIELDS)
    return F.to_json(F.struct(*[F.col(n) for n in fields]), {"ignoreNullFields": "false"}).cast("binary")
