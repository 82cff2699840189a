"""Log jobs against their SQL statements, on clean and on dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of, sql_rows
from logloom.plans import log_queries as lq

CASES = [
    ("log_dedup", lq.LOG_DEDUP_SQL),
    ("offset_gaps", lq.OFFSET_GAPS_SQL),
    ("key_partition_audit", lq.KEY_PARTITION_AUDIT_SQL),
    ("hot_keys_topk", lq.HOT_KEYS_SQL),
    ("partition_balance", lq.PARTITION_BALANCE_SQL),
    ("topic_listing_job", lq.TOPIC_LISTING_SQL),
    ("log_subscribe", lq.LOG_SUBSCRIBE_SQL),
    ("assigned_consume_job", lq.ASSIGNED_CONSUME_SQL),
    ("log_replay_from", lq.LOG_REPLAY_SQL),
    ("seek_page_job", lq.SEEK_PAGE_SQL),
    ("chunk_records", lq.CHUNK_RECORDS_SQL),
    ("format_record_lines", lq.FORMAT_LINES_SQL),
    ("encode_records", lq.ENCODE_RECORDS_SQL),
    ("route_by_key_suffix", lq.ROUTE_BY_KEY_SUFFIX_SQL),
    ("route_by_key_hash", lq.ROUTE_BY_KEY_HASH_SQL),
    ("latest_by_key", lq.LATEST_BY_KEY_SQL),
    ("late_records", lq.LATE_RECORDS_SQL),
    ("replay_runs", lq.REPLAY_RUNS_SQL),
    ("key_order_audit", lq.KEY_ORDER_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_log_jobs_match_sql(spark, request, name, sql, where):
    base = request.getfixturevalue(where)
    assert_same(getattr(lq, name)(spark, base), base, sql)


def test_approx_distinct_keys_within_two_percent(spark, odd):
    exact = {(r[0], r[1]): r[2] for r in sql_rows(odd, lq.APPROX_DISTINCT_KEYS_EXACT_SQL)}
    for r in rows_of(lq.approx_distinct_keys(spark, odd)):
        assert abs(r[2] - exact[(r[0], r[1])]) <= 0.02 * exact[(r[0], r[1])]


def test_chunks_are_full_except_last(spark, odd):
    chunks = lq.chunk_records(spark, odd).groupBy("topic", "partition", "chunk").count()
    last = chunks.groupBy("topic", "partition").agg(F.max("chunk").alias("last"))
    inner = chunks.join(last, ["topic", "partition"]).where("chunk < last")
    assert inner.where("count != 5").count() == 0
