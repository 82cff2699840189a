"""Shared building blocks for the end-to-end jobs: reading tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.sources import log as logsrc
from logloom.sources.tables import read_table

TEXT_TOPIC = "stream-in"
KEYED_TOPIC = "test"
CHANGELOG_TOPIC = "stream-out"


def log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_records")


def stored_rows(spark: SparkSession, base_dir: str, topics: list[str] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Rows of the log as stored, replayed copies included, with only the columns a job needs."""
    log = log_table(spark, base_dir)
    if topics is not None:
        log = logsrc.subscribe(log, topics)
    return log if columns is None else log.select(*dict.fromkeys(["topic", "partition", "offset", *columns]))


def records(spark: SparkSession, base_dir: str, topics: list[str] | None = None,
            columns: list[str] | None = None) -> DataFrame:
    """Stored records, one row per (topic, partition, offset), optionally of some topics."""
    return logsrc.dedupe_records(stored_rows(spark, base_dir, topics, columns))
