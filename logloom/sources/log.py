"""Selecting records of a stored log: subscribe to topics, assign partitions, seek.

All selections are plain predicates on the ``topic``, ``partition`` and ``offset``
columns, so on a Parquet log they reach the scan as pushed filters (and prune
``topic=/partition=`` folders when the log is written partitioned). They work the
same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.streaming.copies import first_copies

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def dedupe_records(log: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset).

    Replayed writes store a record twice with identical columns, so any copy will do.
    In batch the copies are removed with a hash aggregate over the selected columns
    (a key-only dedup would carry ``first(value)`` and fall back to sorting the text).
    On a stream the checkpointed state marks the offsets that have passed.

    A batch job that needs its records sorted gives the ``order``: ranges of it are dealt
    out and sorted first, and copies, then neighbours, are dropped without another shuffle.
    """
    if log.isStreaming:
        return first_copies(log)
    if order is None:
        return log.dropDuplicates()
    copies = Window.partitionBy(*dict.fromkeys([*order, *log.columns])).orderBy(*order)
    return (log.repartitionByRange(*order).withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_copy").sortWithinPartitions(*order))


def subscribe(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Every partition of the named topics (exact names); unknown names add nothing."""
    return log.where(F.col("topic").isin(list(topics)))


def assign(log: DataFrame, topic: str, partitions: Iterable[int]) -> DataFrame:
    """Only the listed partitions of one topic; a partition with no records adds nothing."""
    return log.where((F.col("topic") == topic) & F.col("partition").isin([int(p) for p in partitions]))


def seek(log: DataFrame, topic: str, partition: int, start: int) -> DataFrame:
    """One partition from ``start`` (inclusive) to its end."""
    return log.where((F.col("topic") == topic) & (F.col("partition") == int(partition))
                     & (F.col("offset") >= F.lit(int(start))))


def kafka_options(bootstrap_servers: str, topics: Iterable[str] | None = None,
                  assign_partitions: dict[str, list[int]] | None = None,
                  starting_offsets: dict[str, dict[int, int]] | None = None,
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's ``kafka`` source that mirror subscribe, assign and seek.

    ``extra`` carries transport settings (``kafka.security.protocol`` and so on) as given.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    if assign_partitions is not None:
        opts["assign"] = json.dumps({t: list(map(int, ps)) for t, ps in assign_partitions.items()})
    if starting_offsets is not None:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()})
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = False) -> DataFrame:
    """Read a Kafka cluster into the stored-log columns (needs the Kafka connector jar)."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def record_columns(log: DataFrame, extra: list[str | Column] | None = None) -> DataFrame:
    return log.select(*RECORD_COLUMNS, *(extra or []))


def generate_records(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """``("key-i", "value-i")`` for ``0 <= i < n``, with ``i`` kept as the send order."""
    ids = spark.range(0, int(n), numPartitions=num_partitions)
    return ids.select(F.col("id").alias("seq"),
                      F.concat(F.lit("key-"), F.col("id").cast("string")).alias("key"),
                      F.concat(F.lit("value-"), F.col("id").cast("string")).alias("value"))
