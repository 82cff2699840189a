"""Property tests: the tokenizer against a plain-Python model of split-on-space, and the
wire codecs against Python's own UTF-8 decoder and integer encoding. Each property runs
a whole generated list through one Spark job."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions import codecs
from logloom.functions.text import tokens

TEXT = st.text(alphabet=st.sampled_from(list("aBcZ  \t\n\r,.é你Σσ")), max_size=30)


def split_like_jvm(value):
    """Lower-case, then split at single spaces, dropping trailing empty strings."""
    if value is None:
        return []
    if value == "":
        return [""]
    parts = value.lower().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=300))
def test_tokens_match_split_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", tokens(F.col("value")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == split_like_jvm(v), repr(v)
        assert " ".join(got[i]) == ("" if v is None else v.lower().rstrip(" ")) or v == ""


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=12)), min_size=1, max_size=300))
def test_utf8_decode_matches_python(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    rows = df.select("i", codecs.decode_utf8(F.col("b")).alias("s"),
                     codecs.utf8_malformed(F.col("b")).alias("bad")).collect()
    for r in rows:
        b = blobs[r.i]
        if b is None:
            assert r.s is None and r.bad is False
            continue
        assert r.s == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8")
            assert r.bad is False
        except UnicodeDecodeError:
            assert r.bad is True


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1), min_size=1, max_size=300))
def test_long_codec_round_trip(spark, numbers):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, n long")
    enc = df.select("i", codecs.encode_long(F.col("n")).alias("b"))
    for r in enc.select("i", "b", codecs.decode_long(F.col("b")).alias("back")).collect():
        assert bytes(r.b) == numbers[r.i].to_bytes(8, "big", signed=True)
        assert r.back == numbers[r.i]
