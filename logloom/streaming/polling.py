"""Polling ingest: publish newly inserted rows of a table as keyed records, run after run.

A table source has no change stream, so each run is a bounded batch read of the rows
above the last published id (a literal bound, pushed to the scan or to the database
as a range predicate). The run appends the records, and only then records the new
last id, so a run that fails is simply repeated and no row is published twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions import routing
from logloom.operators import users
from logloom.streaming.batches import append_with_offsets, committed_batches, read_batches, write_batch

PROGRESS = T.StructType([T.StructField("last_id", T.LongType())])
RECORDS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("offset", T.LongType())])
TOPIC_PARTITIONS = 2


def last_published_id(spark: SparkSession, out: str, start_after: int | None) -> int | None:
    """The last id recorded by a finished run, or ``start_after`` before the first run."""
    progress = read_batches(spark, f"{out}/progress", PROGRESS)
    last = progress.agg(F.max("last_id")).first()[0]
    return start_after if last is None else last


def poll_once(read_source: Callable[[], DataFrame], out: str, start_after: int | None,
              topic: str = "users") -> int:
    """One ingest run; returns the number of rows published.

    New rows are appended to the file topic ``out/log`` (hash-routed by key, gap-free
    offsets per partition continued from earlier runs); ``out/progress`` records the
    last published id after the records are written."""
    source = read_source()
    spark = source.sparkSession
    runs = committed_batches(spark, f"{out}/progress")
    run_id = (runs[-1] + 1) if runs else 0
    after = last_published_id(spark, out, start_after)
    if run_id in committed_batches(spark, f"{out}/log"):
        # The records of this run were published but its progress was not recorded:
        # finish the run from what was published instead of reading the source again.
        published = append_with_offsets(None, out, run_id, ["key"], schema=RECORDS)
        top, n = published.agg(F.max(F.col("key").cast("long")), F.count(F.lit(1))).first()
    else:
        fresh = users.rows_after(source, after).checkpoint(eager=True)
        recs = users.as_records(fresh)
        routed = recs.select(F.lit(topic).alias("topic"),
                             routing.hash_partition(F.col("key"), TOPIC_PARTITIONS).alias("partition"),
                             "key", "value")
        append_with_offsets(routed, out, run_id, ["key"])
        top, n = fresh.agg(F.max("id"), F.count(F.lit(1))).first()
    write_batch(spark.createDataFrame([(top if top is not None else after,)], PROGRESS), f"{out}/progress", run_id)
    return n


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The published topic: topic, partition, offset, key, value."""
    return read_batches(spark, f"{out}/log", RECORDS).select("topic", "partition", "offset", "key", "value")
