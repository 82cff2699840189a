"""Producing jobs against their SQL statements, and the atomicity and ordering laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same
from logloom.plans import produce_queries as pq

CASES = [
    ("keyed_produce_job", pq.KEYED_PRODUCE_SQL),
    ("atomic_produce_job", pq.ATOMIC_PRODUCE_SQL),
    ("partition_grow_job", pq.PARTITION_GROW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_produce_jobs_match_sql(spark, request, name, sql, where):
    base = request.getfixturevalue(where)
    assert_same(getattr(pq, name)(spark, base), base, sql)


def test_atomic_batches_are_whole(spark, odd):
    out = pq.atomic_produce_job(spark, odd)
    sizes = out.groupBy("batch").count()
    last = out.agg(F.max("batch")).first()[0]
    assert sizes.where((F.col("count") != 10) & (F.col("batch") != last)).count() == 0


def test_grow_keeps_key_order_per_source_partition(spark, odd):
    out = pq.partition_grow_job(spark, odd).where("key IS NOT NULL")
    assert out.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    w = Window.partitionBy("key", "source_partition").orderBy("source_offset")
    prev = out.withColumn("prev", F.lag("offset").over(w))
    assert prev.where("prev >= offset").count() == 0
