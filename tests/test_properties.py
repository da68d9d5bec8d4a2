"""Property checks of the text and time rules over generated inputs, each
batch of examples evaluated in one Spark job."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callwatch.functions.text import fold_type
from callwatch.functions.times import parse_event_time
from tests import bruteforce as B

TIMES = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2099, 12, 31))


def _iso(t, digits):
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return base + ("." + f"{t.microsecond:06d}"[:digits] if digits else "")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(TIMES, st.integers(0, 7), st.sampled_from(["", " ", "Z", "x"])), min_size=1, max_size=60))
def test_event_time_parser_agrees_with_python(spark, cases):
    texts = [_iso(t, d) + junk for t, d, junk in cases] + [t.strftime("%Y%m%d%H%M%S") for t, _d, _j in cases]
    got = [r.t for r in spark.createDataFrame([(x,) for x in texts], "x string").select(parse_event_time(F.col("x")).alias("t")).collect()]
    for text, value in zip(texts, got):
        if len(text) == 14 and text.isdigit():
            want = dt.datetime.strptime(text, "%Y%m%d%H%M%S")
        else:
            want = B.parse_iso(text)
        assert value == want, text


WORDS = st.text(alphabet=st.sampled_from(list("abcXYZ éÉß")), min_size=0, max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=40))
def test_type_folding_ignores_case_and_spacing(spark, words):
    rows = []
    for w in words:
        rows.append((w, w.upper()))
        rows.append((w, "  " + "   ".join(w.split(" ")) + "\t"))
    out = spark.createDataFrame(rows, "a string, b string").select(fold_type(F.col("a")).alias("a"), fold_type(F.col("b")).alias("b"), fold_type(fold_type(F.col("a"))).alias("aa")).collect()
    for (w, _), r in zip(rows, out):
        assert r.aa == r.a
        assert r.a == " ".join(w.split()).lower()
    for r in out[0::2]:
        assert r.a == r.b or any(ch in "ßéÉ" for ch in r.a + r.b)
