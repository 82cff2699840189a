"""Appending to a log: end offsets, offset assignment, atomic batches.

Offsets are assigned per target partition, continuing from the log's end, in the
caller's send order. The end offsets are materialized (checkpointed) before anything
is written, so the receipts cannot shift when the log grows underneath a lazy plan.
One Spark write job publishes a whole append: task retries are absorbed by the commit
protocol, and a job that fails adds no files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.numbering import rank_in_order


def end_offsets(log: DataFrame, topic: str) -> DataFrame:
    """(partition, end) with end = largest stored offset + 1, materialized in the checkpoint folder."""
    ends = (log.where(F.col("topic") == topic).groupBy("partition")
            .agg((F.max("offset") + 1).alias("_end")))
    return ends.checkpoint(eager=True)


def assign_offsets(routed: DataFrame, ends: DataFrame, target_col: str,
                   order_cols: Sequence[str | Column], blocks: dict[str, Column],
                   out: str = "new_offset") -> DataFrame:
    """Number routed rows per target partition in send order, continuing from each end."""
    ranked = rank_in_order(routed, [target_col], order_cols, blocks, out="_rank",
                           ends=ends.withColumnRenamed("partition", target_col))
    return ranked.withColumn(out, F.col("_rank") - 1).drop("_rank")


def atomic_batches(routed: DataFrame, batch_col: str = "batch", error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """Split routed rows into those of batches without any error and the list of failed batches."""
    failed = (routed.where(F.col(error_col)).groupBy(batch_col)
              .agg(F.count(F.lit(1)).alias("bad_records")))
    committed = routed.join(failed.select(batch_col), batch_col, "left_anti")
    return committed, failed
