"""The block-based numbering paths with tiny blocks, so every operator crosses many block
boundaries, checked against plain single-window answers."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from logloom.functions.text import explode_tokens
from logloom.operators import records as rec, words
from logloom.operators.numbering import offset_block, rank_in_order, running_max, with_range_blocks
from logloom.operators.produce import assign_offsets
from logloom.plans import log_queries, text_queries
from logloom.plans.common import records
from logloom.sources.tables import read_table


def test_rank_in_order_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(0, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o long, tie long")
    ranked = rank_in_order(df, ["g"], ["o", "tie"], {"_b": offset_block(F.col("o"), 7)})
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("o", "tie")).cast("long"))
    assert rows_of(ranked.select("g", "o", "tie", "rank")) == rows_of(want)


def test_range_blocks_split_a_busy_timestamp(spark):
    # nine of ten records share one timestamp
    rows = [(7 if i % 10 else i, i % 2, i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "ts long, partition int, offset long")
    order = ["ts", "partition", "offset"]
    blocks = with_range_blocks(df, order, target_rows=500)
    sizes = [r["count"] for r in blocks.groupBy("_block").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 500
    assert blocks.withColumn("p", F.lag("_block").over(Window.orderBy(*order))).where("p > _block").count() == 0
    ranked = rank_in_order(blocks, ["partition"], order, {"_b": F.col("_block")})
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("partition").orderBy(*order)).cast("long"))
    assert rows_of(ranked.select(*df.columns, "rank")) == rows_of(want)
    assert with_range_blocks(df.limit(0), order).count() == 0


def test_running_max_over_blocks(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), i, i // 7, rnd.choice([None, rnd.randrange(10_000) + i])) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o long, b long, v long")
    got = running_max(df, ["g"], ["o"], "b", "v", "top")
    want = df.withColumn("top", F.max("v").over(Window.partitionBy("g").orderBy("o")))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_small_blocks_running_counts(spark, odd):
    recs = records(spark, odd, ["stream-in"], ["value"])
    assert_same(words.running_counts(recs, block=64), odd, text_queries.RUNNING_WORD_COUNTS_SQL)


def test_running_counts_without_partition_or_offset(spark):
    rows = [(None, 1, "a b"), (None, None, "a"), (0, None, "b a a"), (0, 3, "a"), (0, 90, "a b"), (1, 5, None), (1, 6, ""), (1, 7, "a")]
    recs = spark.createDataFrame(rows, "partition int, offset long, value string")
    in_order = Window.partitionBy("word").orderBy("partition", "offset", "pos")
    want = explode_tokens(recs, keep=["partition", "offset"]).withColumn("cnt", F.row_number().over(in_order))
    assert rows_of(words.running_counts(recs, block=4)) == rows_of(want.select("partition", "offset", "pos", "word", "cnt"))


def test_small_blocks_chunks_and_gaps(spark, odd):
    offs = rec.distinct_offsets(read_table(spark, odd, "log_records"))
    assert_same(rec.chunk_records(offs, 5, block=32).select("topic", "partition", "offset", "chunk"),
                odd, log_queries.CHUNK_RECORDS_SQL)
    assert_same(rec.offset_gaps(read_table(spark, odd, "log_records"), block=16), odd, log_queries.OFFSET_GAPS_SQL)


def test_small_blocks_late_records_and_replay_runs(spark, odd):
    recs = records(spark, odd, columns=["ts"])
    assert_same(rec.late_records(recs, block=16), odd, log_queries.LATE_RECORDS_SQL)
    log = read_table(spark, odd, "log_records").select("topic", "partition", "offset")
    assert_same(rec.replay_runs(log, block=16), odd, log_queries.REPLAY_RUNS_SQL)


def test_small_blocks_key_order_audit(spark, odd):
    recs = records(spark, odd, columns=["key", "ts"])
    assert_same(rec.key_order_audit(recs, block=16), odd, log_queries.KEY_ORDER_AUDIT_SQL)


def test_appends_to_few_partitions_are_numbered_in_many_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(4000).select(F.col("id").alias("seq"), (F.col("id") % 2).cast("int").alias("routed"))
        ends = spark.createDataFrame([(0, 70), (1, 5)], "partition int, _end long")
        numbered = assign_offsets(rows, ends, "routed", ["seq"], {"_b": offset_block(F.col("seq"), 50)})
        found = numbered.select("seq", "new_offset", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.seq: r.new_offset for r in found} == {i: i // 2 + (5 if i % 2 else 70) for i in range(4000)}
    assert max(Counter(r.task for r in found).values()) < 1500
