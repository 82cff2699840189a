"""Changelogs and their tables: fold a keyed stream of updates to its current state.

The latest row per key is picked with ``max_by`` over an ordering struct. ``max_by`` is
aggregated map-side, so one very hot key costs one partial row per task instead of a
skewed shuffle partition. A null value at the latest position deletes the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import codecs


def latest_by_key(changes: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                  values: Sequence[str] = ("value",), delete_when_null: str | None = "value",
                  keep_order: bool = False) -> DataFrame:
    """Current row per key: the values of the row with the largest ``order_by``.

    Rows with a null key are ignored. If ``delete_when_null`` names a column and it is
    null on the latest row, the key has no row. With ``keep_order`` the ordering
    columns of the winning row are returned too.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = list(dict.fromkeys([*values, *(order_by if keep_order else [])]))
    latest = F.max_by(F.struct(*carried), F.struct(*order_by)).alias("_l")
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    folded = (changes.where(present)
              .groupBy(*keys).agg(latest)
              .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in carried]))
    if delete_when_null:
        folded = folded.where(F.col(delete_when_null).isNotNull())
    return folded


def malformed(long_topics: Sequence[str] = ("stream-out",)) -> Column:
    """Whether a wire record's key or value is not what its topic holds."""
    is_long = F.col("topic").isin(list(long_topics))
    return codecs.utf8_malformed(F.col("key")) | F.when(is_long, codecs.long_malformed(F.col("value"))) \
        .otherwise(codecs.utf8_malformed(F.col("value")))


def decode_wire(wire: DataFrame, long_topics: Sequence[str] = ("stream-out",)) -> DataFrame:
    """Decode keys as UTF-8 and values as longs (named topics) or UTF-8 text; flag malformed rows."""
    is_long = F.col("topic").isin(list(long_topics))
    return wire.select(
        "topic", "partition", "offset",
        codecs.decode_utf8(F.col("key")).alias("key"),
        F.when(~is_long, codecs.decode_utf8(F.col("value"))).alias("value_text"),
        F.when(is_long, codecs.decode_long(F.col("value"))).alias("value_long"),
        malformed(long_topics).alias("malformed"),
        *[c for c in ("ts",) if c in wire.columns])


def changelog_records(wire: DataFrame) -> DataFrame:
    """Word-count changelog records with a readable key and a well-formed (or null) value.

    Returns ``(kept, skipped)``: skipped records have a null key or a non-null value
    that is not exactly 8 bytes, and carry a ``reason``.
    """
    reason = (F.when(F.col("key").isNull(), F.lit("null key"))
              .when(codecs.long_malformed(F.col("value")), F.lit("value is not 8 bytes")))
    tagged = wire.withColumn("reason", reason)
    kept = (tagged.where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "ts",
                    codecs.decode_utf8(F.col("key")).alias("word"),
                    codecs.decode_long(F.col("value")).alias("cnt")))
    skipped = tagged.where(F.col("reason").isNotNull())
    return kept, skipped


def fold_counts(changelog: DataFrame) -> DataFrame:
    """Current count per word: the latest record by (ts, partition, offset); null deletes."""
    return latest_by_key(changelog, "word", ["ts", "partition", "offset"], values=["cnt"],
                         delete_when_null="cnt")


def count_corrections(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """``(word, stored_cnt, cnt)`` for every word whose stored count is not the true one; null means no count."""
    both = counts.join(stored.withColumnRenamed("cnt", "stored_cnt"), "word", "full_outer")
    return both.where(~F.col("cnt").eqNullSafe(F.col("stored_cnt"))).select("word", "stored_cnt", "cnt")
