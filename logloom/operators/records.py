"""Operators over the records of a stored log: profiles, gaps, key audits, chunks, pages.

Inputs are log DataFrames (``topic, partition, offset, key, value[, ts]``). Callers
dedupe replayed copies first where a count depends on it (``sources.log.dedupe_records``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions import codecs, formatting
from logloom.operators.numbering import OFFSET_BLOCK, offset_block, rank_in_order


def rekey(df: DataFrame, key_expr: Column) -> DataFrame:
    """Replace the key with a function of key and value; rows whose new key is null are dropped."""
    return df.withColumn("key", key_expr).where(F.col("key").isNotNull())


def distinct_offsets(log: DataFrame) -> DataFrame:
    return log.select("topic", "partition", "offset").distinct()


def log_profile(log: DataFrame) -> DataFrame:
    """Per (topic, partition): records (distinct offsets), first offset and next offset."""
    return (distinct_offsets(log).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset")))


def traffic(log: DataFrame) -> DataFrame:
    """Records and bytes of their keys and values per (topic, partition, hour in UTC).

    Copies are dropped here, after texts have become lengths.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600)
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return (log.select("topic", "partition", "offset", hour.alias("hour"), size.alias("_bytes")).distinct()
            .groupBy("topic", "partition", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes")))


def partition_balance(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, distinct non-null keys, null-key records, share of the topic.

    Counting per (topic, partition, key) first lets a hot key collapse map-side.
    """
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = (per_key.groupBy("topic", "partition")
                .agg(F.sum("n").alias("records"),
                     F.count("key").alias("distinct_keys"),
                     F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys")))
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_part.withColumn("share", F.col("records") / topic_total)


def offset_gaps(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every maximal run of missing offsets between a partition's first and last offset.

    Gaps inside a block come from ``lead`` within the block; gaps that straddle block
    boundaries come from the per-block min/max table, so no task sees a whole partition.
    """
    blk = offset_block(F.col("offset"), block)
    # Copies collapse map-side in the distinct before any shuffle by block.
    d = distinct_offsets(log).withColumn("_blk", blk)
    inner = (d.withColumn("_next", F.lead("offset").over(
        Window.partitionBy("topic", "partition", "_blk").orderBy("offset")))
        .select("topic", "partition", F.col("offset").alias("_prev"), "_next"))
    bounds = d.groupBy("topic", "partition", "_blk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = (bounds.withColumn("_next", F.lead("_lo").over(Window.partitionBy("topic", "partition").orderBy("_blk")))
              .select("topic", "partition", F.col("_hi").alias("_prev"), "_next"))
    pairs = inner.unionByName(across).where(F.col("_next") - F.col("_prev") > 1)
    return pairs.select("topic", "partition",
                        (F.col("_prev") + 1).alias("gap_start"),
                        (F.col("_next") - 1).alias("gap_end"),
                        (F.col("_next") - F.col("_prev") - 1).alias("missing"))


def with_previous(rows: DataFrame, columns: Sequence[str] = (), block: int = OFFSET_BLOCK) -> DataFrame:
    """``rows`` (one per topic, partition and offset) with ``previous``: the offset and
    ``columns`` of the partition's row just before, null for the first.

    Rows find their predecessor inside their offset block; a block's first row takes the
    last row of the block before from a small table, so no task sees a whole partition.
    """
    part = ["topic", "partition"]
    tagged = rows.withColumn("_blk", offset_block(F.col("offset"), block)).withColumn("_row", F.struct("offset", *columns))
    carried = (tagged.groupBy(*part, "_blk").agg(F.max("_row").alias("_last"))
               .withColumn("_carried", F.lag("_last").over(Window.partitionBy(*part).orderBy("_blk"))).drop("_last"))
    inside = F.lag("_row").over(Window.partitionBy(*part, "_blk").orderBy("offset"))
    return (tagged.withColumn("_inside", inside).join(carried, [*part, "_blk"])
            .select(*rows.columns, F.coalesce("_inside", "_carried").alias("previous")))


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose producer time is earlier than that of some earlier offset in their partition.

    The running maximum of ``ts`` along offsets is built per block: the maximum of all
    earlier blocks comes from the small per-block table, the rest from a window inside
    the block, so no task sees a whole partition.
    """
    tagged = records.select("topic", "partition", "offset", "ts").withColumn("_blk", offset_block(F.col("offset"), block))
    per_block = tagged.groupBy("topic", "partition", "_blk").agg(F.max("ts").alias("_bmax"))
    before = (per_block.withColumn("_prior", F.max("_bmax").over(
        Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
        .drop("_bmax"))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max("ts").over(inside))
    keys = ["topic", "partition", "_blk"]
    b = before.withColumnsRenamed({k: f"_b{k}" for k in keys})
    joined = local.join(b, [local[k].eqNullSafe(b[f"_b{k}"]) for k in keys])
    earlier = F.greatest(F.col("_local"), F.col("_prior"))
    return (joined.withColumn("watermark_ts", earlier).where(F.col("ts") < F.col("watermark_ts"))
            .select("topic", "partition", "offset", "ts", "watermark_ts",
                    ((F.unix_micros("watermark_ts") - F.unix_micros("ts")) / F.lit(1e6)).alias("late_by_seconds")))


def key_order_audit(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per (topic, partition, key): records whose producer time is earlier than that of the
    key's previous record in offset order ("inversions"), for keys with at least one.

    The previous record of the same key is found inside each offset block with ``lag``;
    for a key's first record in a block it comes from the key's last record in an
    earlier block (a small per-block summary), so a hot key never sits in one task.
    """
    keyed = (records.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key", "ts")
             .withColumn("_blk", offset_block(F.col("offset"), block)))
    group = ["topic", "partition", "key"]
    inside = Window.partitionBy(*group, "_blk").orderBy("offset")
    local = keyed.withColumn("_prev_ts", F.lag("ts").over(inside))
    ends = (keyed.groupBy(*group, "_blk").agg(F.max_by("ts", "offset").alias("_last_ts"))
            .withColumn("_carry", F.lag("_last_ts").over(Window.partitionBy(*group).orderBy("_blk")))
            .drop("_last_ts"))
    keys = [*group, "_blk"]
    e = ends.withColumnsRenamed({k: f"_e{k}" for k in keys})
    joined = local.join(e, [local[k].eqNullSafe(e[f"_e{k}"]) for k in keys])
    prev = F.coalesce(F.col("_prev_ts"), F.col("_carry"))
    return (joined.where(F.col("ts") < prev).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("inversions")))


def replay_runs(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of records stored more than once: adjacent records of a partition (in offset
    order, gaps skipped) that all have copies, with the number of extra stored rows.

    Gaps-and-islands on two numberings: the rank of a record among all records of its
    partition minus its rank among the copied records is constant along a run.
    """
    stored = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    blocks = {"_blk": offset_block(F.col("offset"), block)}
    ranked = rank_in_order(stored, ["topic", "partition"], ["offset"], blocks, out="_all")
    copied = rank_in_order(ranked.where(F.col("_rows") > 1), ["topic", "partition"], ["offset"], blocks, out="_dup")
    return (copied.withColumn("_run", F.col("_all") - F.col("_dup"))
            .groupBy("topic", "partition", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum(F.col("_rows") - 1).alias("extra_copies"))
            .drop("_run"))


def key_partition_audit(records: DataFrame) -> DataFrame:
    """Non-null keys whose records lie in two or more partitions of a topic."""
    per_part = (records.where(F.col("key").isNotNull())
                .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n")))
    return (per_part.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("records"))
            .where(F.col("partitions") >= 2))


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
          spread_col: str, spread: int = 1024, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols`` order, with a 1-based rank.

    Candidates are first cut to ``k`` per (group, hash bucket of ``spread_col``) in
    parallel; the global top ``k`` is always among them, so the final ranking window
    sees at most ``spread * k`` rows per group.
    """
    bucket = F.pmod(F.hash(F.col(spread_col)), F.lit(int(spread)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
                  .drop("_bucket", "_r"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def hot_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` non-null keys with most records (ties by key), and their share."""
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = top_k(per_key.where(F.col("key").isNotNull()), ["topic"],
                   [F.col("records").desc(), F.col("key").asc()], k, spread_col="key")
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def chunk_records(records: DataFrame, size: int = 5, block: int = OFFSET_BLOCK) -> DataFrame:
    """Chunk number ``(rank - 1) div size`` per partition in offset order; gaps never shrink a chunk."""
    ranked = rank_in_order(records, ["topic", "partition"], ["offset"],
                           {"_blk": offset_block(F.col("offset"), block)})
    return ranked.withColumn("chunk", F.floor((F.col("rank") - 1) / F.lit(int(size))).cast("long")).drop("rank")


def page(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest offsets of an already-seeked partition, plus the next position.

    The offsets are found first, on their column alone; only their rows are then read in
    full and freed of replayed copies.
    """
    offsets = records.select("offset").distinct().orderBy("offset").limit(int(n))
    first = records.join(F.broadcast(offsets), "offset", "left_semi").select(*records.columns).dropDuplicates()
    return first.withColumn("next_offset", F.max("offset").over(Window.partitionBy()) + 1)


def format_lines(records: DataFrame) -> DataFrame:
    """The record, receipt and pair line of every record."""
    p, o, k, v, t = (F.col(c) for c in ("partition", "offset", "key", "value", "topic"))
    return records.select(
        "topic", "partition", "offset",
        formatting.record_line(p, o, k, v).alias("record_line"),
        formatting.receipt_line(t, p, o, k, v).alias("receipt_line"),
        formatting.pair_line(k, v).alias("pair_line"))


def encode_records(records: DataFrame, key_codec: str = "string", value_codec: str = "string") -> DataFrame:
    """Keys and values to wire bytes with the named codecs."""
    enc_k = codecs.CODECS[key_codec][0]
    enc_v = codecs.CODECS[value_codec][0]
    return records.select("topic", "partition", "offset",
                          enc_k(F.col("key")).alias("key"), enc_v(F.col("value")).alias("value"))
