"""Word operators over text records: tokens, counts, running counts and sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import explode_tokens
from logloom.session import new_work_dir, ship_package
from logloom.operators.numbering import OFFSET_BLOCK, block_starts, offset_block


def line_tokens(records: DataFrame) -> DataFrame:
    """One row per record and token: topic, partition, offset, key, pos, word."""
    return explode_tokens(records, keep=["topic", "partition", "offset", "key"])


def word_count(records: DataFrame) -> DataFrame:
    """(word, cnt) for every distinct token; partial counts are combined map-side."""
    words = explode_tokens(records.select("value"), keep=[]).select("word")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def trending_words(records: DataFrame, top: int = 10) -> DataFrame:
    """For each UTC day, the ``top`` words whose counts rose most over the day before; ties by word."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    counts = (explode_tokens(records.withColumn("day", day), keep=["day"])
              .groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")))
    before = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("cnt").alias("_before"))
    rose = (counts.join(before, ["day", "word"], "left").withColumn("previous_cnt", F.coalesce("_before", F.lit(0)))
            .where("cnt > previous_cnt"))
    order = Window.partitionBy("day").orderBy(F.desc(F.col("cnt") - F.col("previous_cnt")), "word")
    return (rose.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("day", "rank", "word", "cnt", "previous_cnt"))


def running_counts(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every occurrence with its word's running count in (partition, offset, pos) order.

    A frequent word would put all its occurrences in one window task, so occurrences
    are counted per (word, partition, offset block), prefix-summed over blocks, and
    numbered only inside their block. A block's start is one more row in front of its
    occurrences, so they are dealt out and sorted once and need no join.
    """
    occ = (explode_tokens(records, keep=["partition", "offset"])
           .withColumn("_blk", offset_block(F.col("offset"), block)))
    keys = ["word", "partition", "_blk"]
    per_block = occ.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = block_starts(per_block, ["word"], ["partition", "_blk"]).where("_start > 0")
    rows = (occ.withColumn("_n", F.lit(1).cast("long"))
            .unionByName(starts.select(*keys, F.col("_start").alias("_n")), allowMissingColumns=True))
    # A start has no offset and no pos, so it sorts first.
    so_far = (Window.partitionBy(*keys).orderBy("offset", "pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("cnt", F.sum("_n").over(so_far)).where("pos is not null")
            .select("partition", "offset", "pos", "word", "cnt"))


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens; copies of a record add no new words."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all, drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def heavy_hitter_summaries(words: DataFrame, k: int) -> DataFrame:
    """Per Spark partition, a Misra-Gries summary of at most ``k`` counters plus the token count.

    Each summary undercounts a word by at most ``n_i / (k + 1)``; summed over
    partitions the error is at most ``N / (k + 1)``. Memory per task is bounded by ``k``
    plus one Arrow batch, whatever the vocabulary.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            batch = pdf["word"].value_counts(dropna=False)
            summary = _misra_gries(summary.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"word": [None], "cnt": [n]})], ignore_index=True)
        out["is_total"] = out["word"].isna()
        out.loc[out["is_total"], "word"] = ""
        yield out

    ship_package(words.sparkSession)
    return words.select("word").mapInPandas(summarize, "word string, cnt long, is_total boolean")


def approx_heavy_words(words: DataFrame, share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """Words with at least ``share`` of all tokens, with estimates within ``error * N``.

    With ``k = ceil(1 / error)`` counters per task the estimate undercounts by at most
    ``error * N``; reporting estimates >= ``(share - error) * N`` keeps every word at or
    above ``share`` and no word below ``share - error``.
    """
    k = int(1.0 / error) + 1
    path = new_work_dir(words.sparkSession, "heavy-hitters")
    heavy_hitter_summaries(words, k).write.parquet(path)
    summaries = words.sparkSession.read.parquet(path)
    total = summaries.where("is_total").agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    merged = (summaries.where(~F.col("is_total")).groupBy("word")
              .agg(F.sum("cnt").alias("cnt_estimate")))
    return (merged.where(F.col("cnt_estimate") >= F.lit(share - error) * total)
            .select("word", F.col("cnt_estimate").cast("double").alias("cnt_estimate")))
