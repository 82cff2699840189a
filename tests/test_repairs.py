"""Corrections of a word-count changelog, and the two parts of an archived log."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from logloom import schemas
from logloom.operators import changelog
from logloom.plans import text_queries
from logloom.sources.log import dedupe_records
from logloom.sources.tables import read_path, read_table


def _written(spark, name: str) -> str:
    """The newest work folder of a job."""
    root = spark.conf.get("spark.checkpoint.dir")
    return max((f"{root}/{d}" for d in os.listdir(root) if d.startswith(name)), key=os.path.getmtime)


def test_corrections_repair_the_changelog(spark, odd):
    wrong = text_queries.word_count_repair_job(spark, odd)
    true_counts = {r.word: r.cnt for r in text_queries.word_count(spark, odd).collect()}
    wire = read_table(spark, odd, "wire_records").where("topic = 'stream-out'")
    before = {r.word: r.cnt for r in changelog.fold_counts(changelog.changelog_records(wire)[0]).collect()}
    assert {r.word: (r.stored_cnt, r.cnt) for r in wrong.collect()} == {
        w: (before.get(w), true_counts.get(w)) for w in {*before, *true_counts} if before.get(w) != true_counts.get(w)}
    corrections = read_path(spark, _written(spark, "changelog-corrections"), schemas.WIRE)
    repaired = wire.select(*schemas.WIRE.fieldNames()).unionByName(corrections)
    assert rows_of(changelog.fold_counts(changelog.changelog_records(repaired)[0])) == sorted(true_counts.items(), key=repr)
    assert repaired.join(corrections.select("partition", "offset"), ["partition", "offset"]).count() == corrections.count()


def test_sorted_records_without_copies(spark):
    rows = [("t", 0, 5, "a", "x"), ("t", 0, 5, "a", "x"), ("t", 0, 5, "a", None), ("t", 0, 5, "a", None), ("t", 0, None, None, "x"),
            ("t", 0, None, None, "x"), ("t", None, 1, "a", "x"), (None, 0, 1, "a", ""), (None, 0, 1, "a", ""), ("s", 1, 2, "b", "y")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    order = ["topic", "partition", "offset"]
    found = dedupe_records(log, order=order)
    assert rows_of(found) == rows_of(log.dropDuplicates()) == sorted(set(rows), key=repr)
    within = Window.partitionBy("task").orderBy("row")
    placed = found.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    assert rows_of(placed.withColumn("row", F.row_number().over(within))) == rows_of(
        placed.withColumn("row", F.row_number().over(Window.partitionBy("task").orderBy(*order, "row"))))
    assert dedupe_records(log.limit(0), order=order).count() == 0
