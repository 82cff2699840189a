"""Tokenizing text records into words.

The tokenizer splits the way ``value.toLowerCase().split(" ")`` does on the JVM:

* the value is lower-cased, trailing U+0020 spaces are dropped, and the rest is cut at
  every single U+0020, so leading or doubled spaces give empty tokens;
* ``''`` gives one empty token; a value of only spaces, or null, gives none;
* tabs, CR, LF and punctuation are part of tokens.

Plain ``split`` on a Spark string keeps trailing empty strings, hence the ``rtrim``
(which strips U+0020 only) before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tokens(value: Column) -> Column:
    """Array of the value's tokens (see module docstring); empty array for null."""
    trimmed = F.rtrim(value)
    return (F.when(value.isNull(), F.array().cast(T.ArrayType(T.StringType())))
            .when(value == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast(T.ArrayType(T.StringType())))
            .otherwise(F.split(F.lower(trimmed), " ", -1)))


def explode_tokens(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                   pos_col: str = "pos", word_col: str = "word",
                   split_fn=tokens) -> DataFrame:
    """One row per token with its 0-based position; rows without tokens vanish.

    ``split_fn`` maps a value column to an array column, so callers can plug in another
    value flat-mapper that Spark's built-in functions can express.
    """
    keep = keep or []
    return df.select(*keep, F.posexplode(split_fn(F.col(value_col))).alias(pos_col, word_col))
