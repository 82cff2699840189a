"""Wire decoding and the changelog fold against a plain-Python decoding of the same rows."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logloom.functions import codecs
from logloom.plans import log_queries as lq


def _wire_rows(base):
    return pq.read_table(f"{base}/wire_records.parquet").to_pylist()


def _long(b):
    return int.from_bytes(b, "big", signed=True) if b is not None and len(b) == 8 else None


def _text(b):
    return b.decode("utf-8", "replace") if b is not None else None


def _bad_utf8(b):
    if b is None:
        return False
    try:
        b.decode("utf-8")
        return False
    except UnicodeDecodeError:
        return True


def test_decode_wire_records_matches_python(spark, odd):
    want = {}
    for r in _wire_rows(odd):
        is_long = r["topic"] == "stream-out"
        malformed = _bad_utf8(r["key"]) or (
            (r["value"] is not None and len(r["value"]) != 8) if is_long else _bad_utf8(r["value"]))
        want[(r["topic"], r["partition"], r["offset"])] = (
            _text(r["key"]), None if is_long else _text(r["value"]),
            _long(r["value"]) if is_long else None, malformed)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value_text, r.value_long, r.malformed)
           for r in lq.decode_wire_records(spark, odd).collect()}
    assert got == want


def test_counts_from_changelog_matches_python(spark, odd):
    latest = {}
    for r in _wire_rows(odd):
        if r["topic"] != "stream-out" or r["key"] is None:
            continue
        if r["value"] is not None and len(r["value"]) != 8:
            continue
        word = _text(r["key"])
        order = (r["ts"], r["partition"], r["offset"])
        if word not in latest or order > latest[word][0]:
            latest[word] = (order, _long(r["value"]))
    want = {w: c for w, (_, c) in latest.items() if c is not None}
    got = {r.word: r.cnt for r in lq.counts_from_changelog(spark, odd).collect()}
    assert got == want


def test_codec_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (-1, ""), (256, None), (-9223372036854775808, "é€𐐀")],
                               "n long, s string")
    back = df.select(codecs.decode_long(codecs.encode_long(F.col("n"))).alias("n"),
                     codecs.decode_utf8(codecs.encode_utf8(F.col("s"))).alias("s"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    hexes = [r[0] for r in df.select(F.hex(codecs.encode_long(F.col("n")))).collect()]
    assert hexes == ["0000000000000001", "FFFFFFFFFFFFFFFF", "0000000000000100", "8000000000000000"]
