"""Routers: column expressions that pick the log partition a record is written to.

Suffix router. A null key, or one that does not start with ``key-`` (case-sensitive),
goes to partition 0. Otherwise the rest of the key must be an optional sign followed by
ASCII digits that fit a 32-bit signed integer; the partition is that number's truncated
remainder by 2, so the sign is kept. Any other rest, or a result of -1, cannot be routed.
The modulus is always 2, whatever the topic's size.

Hash router. The first 8 hex digits of the MD5 of the key's UTF-8 bytes, read as an
unsigned number, modulo ``n``. A null key hashes the text ``"<partition>:<offset>"`` of
its source record so null-keyed records still spread across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUFFIX_PREFIX = "key-"
SUFFIX_MODULUS = 2
# Rest of a routable key: optional sign and ASCII digits, anchored at both ends
# (``\z``, because ``$`` would also accept a trailing line break).
SUFFIX_DIGITS = r"\A[+-]?[0-9]+\z"


def suffix_partition(key: Column) -> Column:
    """The suffix router's partition, or null when the key cannot be routed."""
    rest = F.substring(key, len(SUFFIX_PREFIX) + 1, 1 << 30)
    number = F.when(rest.rlike(SUFFIX_DIGITS), rest.try_cast("int"))
    remainder = number % F.lit(SUFFIX_MODULUS)
    routed = (F.when(key.isNull() | ~key.startswith(SUFFIX_PREFIX), F.lit(0))
              .otherwise(F.when(remainder >= 0, remainder)))
    return routed.cast("int")


def route_by_key_suffix(df: DataFrame, key_col: str = "key", out: str = "routed",
                        on_error: str = "raise") -> DataFrame:
    """Add the suffix router's partition as ``out``.

    ``on_error="raise"`` fails the job at the first unroutable key; ``"flag"`` adds an
    ``error`` column (true exactly when ``out`` is null) instead.
    """
    routed = suffix_partition(F.col(key_col))
    if on_error == "flag":
        return df.withColumn(out, routed).withColumn("error", F.col(out).isNull())
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'flag', not {on_error!r}")
    failure = F.raise_error(F.concat(F.lit("unroutable key: "), F.coalesce(F.col(key_col), F.lit("null"))))
    return df.withColumn(out, F.when(routed.isNull(), failure.cast("int")).otherwise(routed))


def hash_partition(key: Column, n: int, partition: Column | None = None,
                   offset: Column | None = None) -> Column:
    """Hash router's partition in ``[0, n)``; equal non-null keys always agree."""
    if partition is not None and offset is not None:
        fallback = F.concat(partition.cast("string"), F.lit(":"), offset.cast("string"))
        key = F.coalesce(key, fallback)
    bucket = F.conv(F.substring(F.md5(key.cast("binary")), 1, 8), 16, 10).cast("long")
    return F.pmod(bucket, F.lit(int(n))).cast("int")


def route_by_key_hash(df: DataFrame, n: int, key_col: str = "key", out: str = "routed",
                      partition_col: str = "partition", offset_col: str = "offset") -> DataFrame:
    return df.withColumn(out, hash_partition(F.col(key_col), n, F.col(partition_col), F.col(offset_col)))
