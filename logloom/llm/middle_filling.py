"""Fill-in-middle examples: a text's middle moved behind the rest, so that a model learns to fill gaps.

Texts are cut between units: words of letters A-Z, and single other characters. Spark counts
a text's units, draws two cuts from a hash of the document's id, and writes both numbers into
a regular expression for that row, whose possessive groups take exactly so many units each.
One match then gives prefix, middle and suffix. Everything is Spark SQL.

The three parts stand in one of two orders, each behind its marker::

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

Some texts stay plain, as do empty ones and those that hold a marker themselves; so
:func:`restore` gives back the exact text from output and form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``(<key>, n, form, prefix_chars, middle_chars, output)`` for every row of ``documents``.

    ``n`` counts units, ``form`` is ``plain``, ``psm`` or ``spm``; the lengths are null for plain
    texts. ``plain_percent`` of all texts stay plain, ``spm_percent`` of the others are ``spm``.
    A null text counts as empty. Rows with equal keys are cut by the same draws, and so are
    all rows without a key. Other columns are ignored; no rows give none. A row needs memory for
    its own text and units only, about 60 bytes a unit.
    """
    cut1, cut2, plain, order = _draws(F.col("key"), seed)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    rows = rows.select(
        "key", "text", "n",
        F.least(cut1 % (F.col("n") + 1), cut2 % (F.col("n") + 1)).alias("begin"),
        F.greatest(cut1 % (F.col("n") + 1), cut2 % (F.col("n") + 1)).alias("end"),
        F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    parts = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)", "begin", F.col("end") - F.col("begin"))
    moved = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2") \
        .otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.select("key", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                       .otherwise(F.regexp_replace("text", parts, moved)).alias("output"))
    at = {marker: F.instr("output", marker) for marker in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    return rows.select(
        F.col("key").alias(key), "n", "form",
        (after_prefix - at[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - (len(MIDDLE) - 1)).cast("long")
        .alias("middle_chars"),
        "output")


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    psm = F.regexp_replace(output, F.lit(rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
