"""Tokenizer edge cases and the text-topic jobs against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from logloom.functions.text import tokens
from logloom.plans import text_queries as tq

# value -> expected tokens, following the JVM's split(" ") after lower-casing
TOKEN_CASES = [
    ("Hello World", ["hello", "world"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    ("a \n", ["a", "\n"]),
    ("Hi, hi", ["hi,", "hi"]),
    ("你好 世界", ["你好", "世界"]),
    ("ΟΔΟΣ İx", ["οδος", "i̇x"]),
    (None, []),
]


def test_tokens_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", tokens(F.col("value")).alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


@pytest.mark.parametrize("name,sql", [
    ("word_count", tq.WORD_COUNTS_SQL),
    ("line_tokens", tq.TEXT_TOKENS_SQL),
    ("running_counts", tq.RUNNING_WORD_COUNTS_SQL),
])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_text_jobs_match_sql(spark, request, name, sql, where):
    base = request.getfixturevalue(where)
    assert_same(getattr(tq, name)(spark, base), base, sql)


def test_word_count_laws(spark, sf001):
    counts = tq.word_count(spark, sf001)
    assert counts.agg(F.sum("cnt")).first()[0] == tq.token_total(spark, sf001)
    assert counts.where(F.col("word") != F.lower("word")).count() == 0


def test_running_counts_end_at_word_count(spark, odd):
    ends = tq.running_counts(spark, odd).groupBy("word").agg(F.max("cnt").alias("cnt"), F.count("*").alias("n"))
    wc = tq.word_count(spark, odd)
    assert ends.where("cnt != n").count() == 0
    assert ends.select("word", "cnt").exceptAll(wc).count() == 0 and wc.exceptAll(ends.select("word", "cnt")).count() == 0


def test_approx_distinct_words_within_two_percent(spark, sf001):
    est = tq.approx_distinct_words(spark, sf001).first()[0]
    exact = tq.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_heavy_words_bounds(spark, odd):
    exact = {r.word: r.cnt for r in tq.word_count(spark, odd).collect()}
    n = sum(exact.values())
    got = {r.word: r.cnt_estimate for r in tq.approx_heavy_words(spark, odd).collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.004 * n
        assert abs(est - exact[w]) <= 0.001 * n
