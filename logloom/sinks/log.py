"""Writing logs, snapshots and quarantines as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

LOG_PARTITION_COLUMNS = ["topic", "partition"]


def write_log(records: DataFrame, target: str, mode: str = "append") -> None:
    """Write log records under ``topic=/partition=`` folders, files clustered by offset.

    Range-partitioning on (topic, partition, offset) gives each file a tight offset
    range, so later seeks skip files and row groups by their statistics, and a large
    log partition is written by many tasks instead of one; adaptive execution sizes the
    ranges. Callers drop replayed copies before (with map-side partial aggregation), so
    a record stored many times never piles up in one range.
    """
    (records.repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode(mode).partitionBy(*LOG_PARTITION_COLUMNS).parquet(target))
