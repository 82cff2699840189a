"""Small hand-built logs with known answers: appends, positions, pages, chunks, folds, handlers."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions import routing
from logloom.operators import changelog, handlers, produce
from logloom.operators.numbering import offset_block
from logloom.sources import log as logsrc


def _append(spark, existing, recs, topic="test"):
    """Suffix-route and number ``recs`` after the ends of ``existing``."""
    ends = produce.end_offsets(existing, topic)
    routed = routing.route_by_key_suffix(recs)
    numbered = produce.assign_offsets(routed, ends, "routed", ["seq"], {"_b": offset_block(F.col("seq"))})
    return numbered.select(F.lit(topic).alias("topic"), F.col("routed").alias("partition"),
                           F.col("new_offset").alias("offset"), "key", "value")


def _empty_log(spark):
    return spark.createDataFrame([], schemas.LOG)


def test_unroutable_key_fails_the_batch(spark):
    bad = logsrc.generate_records(spark, 9).withColumn(
        "key", F.when(F.col("seq") == 8, F.lit("key-x")).otherwise(F.col("key")))
    with pytest.raises(Exception, match="unroutable key"):
        _append(spark, _empty_log(spark), bad).collect()
    flagged = routing.route_by_key_suffix(bad.withColumn("batch", F.lit(0)), on_error="flag")
    committed, failed = produce.atomic_batches(flagged)
    assert committed.count() == 0 and failed.first().bad_records == 1


def test_changelog_fold_deletes_on_null(spark):
    ch = spark.createDataFrame([("a", "1", 1), ("b", "1", 2), ("a", "2", 3), ("b", None, 4)],
                               "key string, value string, o long")
    assert [tuple(r) for r in changelog.latest_by_key(ch, "key", ["o"]).collect()] == [("a", "2")]


def test_ordered_and_pooled_handlers(spark):
    rows = [("t", p, o, f"k{o}", "v") for p in (0, 1) for o in (0, 2, 3, 7)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    out = handlers.process_partitions(log, handlers.previous_offset_handler,
                                      "topic string, partition int, offset long, previous_offset long")
    got = {(r.partition, r.offset): r.previous_offset for r in out.collect()}
    assert got == {(p, o): prev for p in (0, 1) for o, prev in ((0, None), (2, 0), (3, 2), (7, 3))}

    def shout(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"offset": pdf["offset"], "line": pdf["key"].str.upper()})

    pooled = handlers.process_records(log, shout, "offset long, line string")
    assert sorted(r.line for r in pooled.collect()) == sorted(f"K{o}" for _ in (0, 1) for o in (0, 2, 3, 7))
    lines = handlers.process_records(log, handlers.record_line_handler).where("partition = 0 AND offset = 2")
    assert lines.first().line == "partition = 0, offset = 2, key = k2, value = v"
