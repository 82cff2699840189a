"""Repeated lines across documents, found up to one character edit.

Two lines within one edit agree outside the half that holds the edit, so a line is cut into
two segments (one more than the edits allowed) and posted under each segment together with
a length: its own, and the length of a partner that is one character shorter. Lines that
share a posting key have equal text outside a window; only the windows are compared.

A frequent segment would bring together many different lines. Such a list is not compared
pair by pair: its windows are cut into smaller ones and posted again, until the lists are
short or the window is a single character, where all members are one edit apart and one
link each says everything. No link is lost at any list size, and the text carried along
shrinks with the window.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import stored

#: Lines with fewer characters say too little to be called copies; they are always kept.
MIN_CHARS = 20
#: Members up to which a posting list is compared pair by pair, and the windows that a
#: longer list's window is cut into.
SHORT_LIST, PARTS = 12, 8

_AROUND = " \t\r\f\v"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _half_keys(line: Column, length: Column, shorter: int) -> list[Column]:
    """Keys of the two segments as seen by lines of ``length - shorter`` characters."""
    target = length - shorter
    half = F.floor(target / 2).cast("int")
    return [F.xxhash64(target, F.lit(0), F.right(line, target - half)),
            F.xxhash64(target, F.lit(1), F.left(line, half))]


def _windows(line: Column, length: Column, shorter: int) -> list[Column]:
    """Under the same keys: what the other segment leaves open, and its length in the shorter line."""
    target = length - shorter
    half = F.floor(target / 2).cast("int")
    keys = _half_keys(line, length, shorter)
    return [F.struct(keys[0].alias("key"), F.left(line, length - (target - half)).alias("open"), half.alias("width")),
            F.struct(keys[1].alias("key"), F.right(line, length - half).alias("open"), (target - half).alias("width"))]


def _cut(lists: DataFrame) -> DataFrame:
    """Every window cut into up to ``PARTS`` smaller ones; the text around them joins the key."""
    parts = F.least(F.lit(PARTS), F.col("width"))
    rows = lists.select("key", "id", "open", "width", parts.alias("parts"),
                        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    begin = F.floor(F.col("part") * F.col("width") / F.col("parts")).cast("int")
    rest = F.col("width") - F.floor((F.col("part") + 1) * F.col("width") / F.col("parts")).cast("int")
    return rows.select(
        F.xxhash64("key", "part", F.left("open", begin), F.right("open", rest)).alias("key"), "id",
        F.substring(F.col("open"), begin + 1, F.length("open") - begin - rest).alias("open"),
        (F.col("width") - begin - rest).alias("width"))


def _links(lists: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between lines that share a key and are one edit apart in their windows."""
    found = []
    while True:
        sizes = lists.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
        lists = stored(lists.join(sizes, "key"), "posting-lists")
        short = lists.filter((F.col("n") <= SHORT_LIST) & (F.col("width") > 1))
        other = short.select(F.col("key").alias("other_key"), F.col("id").alias("b"), F.col("open").alias("other_open"))
        found.append(short.join(other, (F.col("key") == F.col("other_key")) & (F.col("id") < F.col("b"))
                                & (F.levenshtein("open", "other_open", 1) >= 0)).select(F.col("id").alias("a"), "b"))
        # a window of one character: equal lengths are one substitution apart; a longer line
        # is one insertion away from the line whose character it also holds
        last = lists.filter("width <= 1")
        single = last.filter(F.length("open") <= 1)
        anchor = single.groupBy("key").agg(F.min("id").alias("b"))
        found.append(single.join(anchor, "key").select(F.col("id").alias("a"), "b"))
        longer = last.filter(F.length("open") == 2).select("key", "id", F.explode(
            F.array_distinct(F.array(F.left("open", F.lit(1)), F.right("open", F.lit(1))))).alias("open"))
        found.append(longer.join(single.select("key", "open", F.col("id").alias("b")), ["key", "open"])
                     .select(F.col("id").alias("a"), "b"))
        lists = lists.filter((F.col("n") > SHORT_LIST) & (F.col("width") > 1)).drop("n")
        if lists.isEmpty():
            break
        lists = _cut(lists)
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def line_classes(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The class of equal or nearly equal lines that each line belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Lines end at line
    feeds and are compared without the white space around them; those under ``min_chars``
    characters have no row. Lines that a chain of single edits connects are one class.
    Returns ``doc_id``, ``line_no`` (from 0), ``class_doc_id`` and ``class_line_no`` (the
    first line of the class by document and line number) and ``kept`` (whether that is this
    line). A null or empty text has no lines.
    """
    line = F.btrim("line", F.lit(_AROUND))
    lines = documents.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("line_no", "line")) \
        .select("doc_id", "line_no", line.alias("line")).withColumn("length", F.length("line")) \
        .filter(F.col("length") >= min_chars)
    own, shorter = (F.array(*_half_keys(F.col("line"), F.col("length"), d)) for d in (0, 1))
    prints = stored(lines.select("doc_id", "line_no", F.xxhash64("line").alias("print_a"),
                                 F.xxhash64(F.lit(1), F.col("line"), "length").alias("print_b"),
                                 F.concat(own, shorter).alias("keys")), "line-prints")
    same = ["print_a", "print_b"]
    firsts = stored(prints.groupBy(*same).agg(F.min(F.struct("doc_id", "line_no")).alias("id")), "distinct-lines")
    # keys under which different lines meet, then the lines posted there
    meeting = prints.select("print_a", F.explode("keys").alias("key")).groupBy("key") \
        .agg(F.min("print_a").alias("least"), F.max("print_a").alias("most")).filter("least <> most").select("key")
    posted = prints.join(firsts.select("id"), (F.col("id.doc_id") == F.col("doc_id"))
                         & (F.col("id.line_no") == F.col("line_no"))) \
        .select("id", F.explode("keys").alias("key")).join(meeting, "key")
    wanted = posted.groupBy("id.doc_id").agg(F.collect_set("id.line_no").alias("numbers"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id") \
        .select("doc_id", "numbers", _lines(F.col("text")).alias("lines")) \
        .filter(F.size("lines") > 0) \
        .select(F.col("doc_id"), F.explode(F.transform("numbers", lambda i: F.struct(
            i.alias("line_no"), F.btrim(F.get("lines", i), F.lit(_AROUND)).alias("line")))).alias("x")) \
        .select(F.struct("doc_id", "x.line_no").alias("id"), "x.line").withColumn("length", F.length("line"))
    windows = [w for d in (0, 1) for w in _windows(F.col("line"), F.col("length"), d)]
    lists = texts.select("id", F.explode(F.array(*windows)).alias("w")).select("w.key", "id", "w.open", "w.width") \
        .join(meeting, "key")
    groups = connected_components(_links(lists)).withColumnRenamed("node", "id")
    classes = firsts.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("class"))
    return prints.select("doc_id", "line_no", *same).join(classes, same) \
        .select("doc_id", "line_no", F.col("class.doc_id").alias("class_doc_id"),
                F.col("class.line_no").alias("class_line_no"),
                (F.struct("doc_id", "line_no") == F.col("class")).alias("kept"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with only the first line of every class, in all their columns.

    ``n_chars``, where there is one, follows the new text. A document of which nothing but
    white space is left goes; one that had no text to begin with stays as it is.
    """
    repeated = line_classes(documents, min_chars).filter(~F.col("kept")) \
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))
    # a whole row is one column here, so that no column of the documents can clash with these
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(repeated, "doc_id", "left") \
        .withColumn("lines", _lines(F.col("row.text")))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeated"))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")) \
        .otherwise(F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "\n"))
    shortened = joined.withColumn("text", text) \
        .filter(F.col("repeated").isNull() | (F.length(F.btrim("text", F.lit(_AROUND + "\n"))) > 0))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return shortened.select(row.alias("row")).select("row.*")
