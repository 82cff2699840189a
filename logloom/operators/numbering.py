"""Numbering rows in order within large groups without a single-task window.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task. A log has few partitions, so that would put a whole partition of a
huge log in one task. Instead rows are cut into *blocks*, coarse ranges of the order
(for example ``offset div 65536``):

1. count rows per (group, block) -- a small table, aggregated map-side;
2. prefix-sum those counts over the blocks of each group, giving each block's start;
3. number rows inside each (group, block) and add the block's start.

Only step 2 sees a whole group, and it sees one row per block. Steps 1 and 3 shuffle on
(group, block), so a hot group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import stored

# Default block width: offsets per block.
OFFSET_BLOCK = 1 << 16


def offset_block(offset: Column, width: int = OFFSET_BLOCK) -> Column:
    return F.floor(offset / F.lit(int(width))).cast("long")


def with_range_blocks(df: DataFrame, order_cols: Sequence[str | Column], out: str = "_block",
                      target_rows: int = 1 << 20, rows: int | None = None) -> DataFrame:
    """Add ``out``: numbers of consecutive ranges in ``order_cols`` order, of at most about ``target_rows`` rows.

    Spark samples the split points over all the columns together, so if they tell rows apart,
    no value of the first one, such as a timestamp that most records share, makes a large block.
    Ranges are planned at half the target, which leaves room for the error of the sample.
    ``rows`` is the number of rows, counted if not given. The result is written to the work
    folder, as a second run could split elsewhere.
    """
    n = df.count() if rows is None else rows
    blocks = max(1, -(-2 * n // int(target_rows)))
    return stored(df.repartitionByRange(blocks, *order_cols).withColumn(out, F.spark_partition_id()), "blocks")


def block_starts(blocks: DataFrame, group_cols: Sequence[str], block_cols: Sequence[str],
                 count_col: str = "_n", out: str = "_start") -> DataFrame:
    """Rows before each block within its group, from a table of per-block counts."""
    w = (Window.partitionBy(*group_cols).orderBy(*block_cols)
         .rowsBetween(Window.unboundedPreceding, -1))
    return blocks.withColumn(out, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("long"))


def running_max(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], block_col: str,
                value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of a group up to each row, by blocks that follow ``order_cols``.

    Nulls don't count; ``out`` is null until the first value. Group columns must not be null.
    """
    keys = [*group_cols, block_col]
    before = Window.partitionBy(*group_cols).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(*keys).agg(F.max(value).alias("_top")).withColumn("_top", F.max("_top").over(before))
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_within", F.max(value).over(within)).join(tops, keys)
            .withColumn(out, F.greatest("_within", "_top")).drop("_within", "_top"))


def rank_in_order(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                  blocks: dict[str, Column], out: str = "rank", ends: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the 1-based, gap-free rank of each row within its group.

    ``order_cols`` must order rows uniquely within a group, and sorting by the
    ``blocks`` columns (name -> expression) must agree with sorting by ``order_cols``.
    Group columns are compared with null-safe equality.

    ``ends`` (the group columns and ``_end``) tells how many rows groups had before; their ranks
    go on from there. It is added to the blocks' starts: a join of the rows themselves on the
    group columns would bring a whole group into one task.
    """
    group_cols = list(group_cols)
    bnames = list(blocks)
    tagged = df.withColumns(blocks)
    counts = tagged.groupBy(*group_cols, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    starts = block_starts(counts, group_cols, bnames).drop("_n")
    if ends is not None:
        starts = (starts.join(ends, group_cols, "left")
                  .withColumn("_start", F.col("_start") + F.coalesce("_end", F.lit(0))).drop("_end"))
    local = Window.partitionBy(*group_cols, *bnames).orderBy(*order_cols)
    ranked = tagged.withColumn("_local", F.row_number().over(local).cast("long"))
    keys = group_cols + bnames
    joined = ranked.join(starts.withColumnsRenamed({c: f"_s_{c}" for c in keys}),
                         [ranked[c].eqNullSafe(F.col(f"_s_{c}")) for c in keys], "inner")
    return (joined.withColumn(out, F.col("_start") + F.col("_local"))
            .drop("_start", "_local", *bnames, *[f"_s_{c}" for c in keys]))
