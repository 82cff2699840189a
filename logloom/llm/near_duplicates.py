"""Near-duplicate documents: a MinHash signature join confirmed on full shingle sets.

A document's set is its distinct shingles of five words (see :func:`shingle_set`).
Documents with equal sets collapse to one before the join, so a group of copies counts
once however large it is. The join then works on signatures of ``COORDINATES`` values:

* each coordinate-value pair is a posting key; keys that a single document holds are
  counted but never joined;
* two documents that agree on at least ``MATCHES`` coordinates must share one of the
  ``COORDINATES - MATCHES + 1`` rarest keys of either, so only those are posted (the
  prefix) and the frequent rest is skipped;
* a short posting list is merged pair by pair. In a long list every member is first paired
  with the list's most typical members only (those that hold most of its frequent keys),
  which connects most of a large group by few pairs;
* what these links leave apart in a long list is then compared in full: every member outside
  the list's largest group meets all members of other groups. Pairs inside a group are never
  formed, and no link between groups is lost;
* pairs that agree on too few coordinates are dropped inside the join, and every other pair
  is confirmed on both full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import small_side, stored
from logloom.llm.words import mix, text_batches, word_hashes
from logloom.session import ship_package

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Values in a signature, and how many of them a pair must share to be looked at. A pair at
#: similarity 0.8 shares 51 on average, and fewer than 40 about three times in ten thousand.
COORDINATES, MATCHES = 64, 40
#: Members up to which a posting list is merged pair by pair, and typical members that a
#: longer list is compared with.
SHORT_LIST, TYPICAL_MEMBERS = 12, 3
#: Members outside a long list's largest group that one join key compares with the others.
DEALT_MEMBERS = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
_SALTS = mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64) * _STEP)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the shingles of one text, given its word hashes.

    Fewer than five words make one shingle of all of them; no words make none.
    """
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        joined = joined * _STEP + words[i:len(words) - width + 1 + i]
    return np.unique(mix(joined))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        values = shingles[i:i + 4096, None] * _FACTORS + _SALTS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _each_set(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts = batch.column(1).fill_null("")
    words, begins = word_hashes(texts, 0, len(texts))
    for i in range(len(texts)):
        yield shingle_set(words[begins[i]:begins[i + 1]])


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]).astype(np.int32)
    flat = np.concatenate([*rows, np.zeros(0, np.uint64)]).astype(np.uint64, copy=False).view(np.int64)
    return pa.ListArray.from_arrays(offsets, flat)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sizes, prints, keys, sketches = [], [], [], []
        for shingles in _each_set(batch):
            sizes.append(len(shingles))
            prints.append((shingles.sum(dtype=np.uint64), mix(shingles + _STEP).sum(dtype=np.uint64)))
            values = mix(signature(shingles) ^ _SALTS) if len(shingles) else np.zeros(0, np.uint64)
            keys.append(values)
            # four bits of every coordinate, sixteen coordinates to a long
            low = (values >> np.uint64(60)).reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
            sketches.append(low.sum(axis=1, dtype=np.uint64) if len(values) else np.zeros(4, np.uint64))
        prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
        sketches = np.array(sketches, np.uint64).reshape(-1, 4).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), _lists(keys),
             *(pa.array(np.ascontiguousarray(sketches[:, i])) for i in range(4))],
            names=["doc_id", "n_shingles", "print_a", "print_b", "keys", "s0", "s1", "s2", "s3"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(list(_each_set(batch)))], names=["doc_id", "shingles"])


def _agreement(left: str, right: str) -> Column:
    """Coordinates on which two sketches agree (at least as many as the signatures do)."""
    nibble = F.lit(0x1111111111111111)
    differing = F.lit(0)
    for i in range(4):
        x = F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing = differing + F.bit_count(x.bitwiseAND(nibble))
    return F.lit(COORDINATES) - differing


def _colliding(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Ids of ``left.a`` and ``right.b`` under one key that meet ``condition``, smaller id first."""
    right = right.withColumnRenamed("key", "other_key")
    return left.join(right, (F.col("key") == F.col("other_key")) & condition) \
        .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))


def posting_lists(sets: DataFrame) -> DataFrame:
    """The prefix of every signature: rows ``(key, n, a)``, where ``n`` documents hold the key.

    ``sets`` has one row per distinct set; ``a`` is what a comparison needs of it.
    """
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keys.join(counts, "key").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared"), F.sum("n").alias("typical"))
    # keys that no other document holds are the rarest, so they use up the prefix first
    room = F.size("shared") - (MATCHES - 1)
    sketch = F.struct("typical", "doc_id", "n_shingles", "s0", "s1", "s2", "s3")
    return shared.filter(room > 0).join(sets.select("doc_id", "n_shingles", "s0", "s1", "s2", "s3"), "doc_id") \
        .select(sketch.alias("a"), F.explode(F.slice("shared", F.lit(1), room)).alias("post")) \
        .select("post.key", "post.n", "a")


def _alike(percent: int) -> Column:
    """Whether ``a`` and ``b`` may reach ``percent``, by their sketches and sizes."""
    return (_agreement("a", "b") >= MATCHES) & (
        100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))


def first_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of short lists, and of long lists' members with typical ones."""
    short = postings.filter(F.col("n") <= SHORT_LIST).select("key", "a")
    long = postings.filter(F.col("n") > SHORT_LIST).select("key", "a")
    typical = long.groupBy("key", F.pmod(F.xxhash64("a.doc_id"), F.lit(TYPICAL_MEMBERS)).alias("part")) \
        .agg(F.max("a").alias("b")).select("key", "b")
    return _colliding(short, short.withColumnRenamed("a", "b"), (F.col("a.doc_id") < F.col("b.doc_id")) & _alike(percent)) \
        .union(_colliding(long, typical, (F.col("a.doc_id") != F.col("b.doc_id")) & _alike(percent))).distinct()


def _shingles(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The full sets of the documents in ``ids``; texts are read in place, not moved."""
    return stored(documents.join(small_side(stored(ids.distinct(), "paired")), "doc_id")
                  .mapInArrow(_set_batches, "doc_id long, shingles array<long>"), "shingles")


def _close(left: str, right: str, percent: int) -> Column:
    """Whether two full sets reach ``percent``: shared / (sizes - shared), with the shared part counted once."""
    return (100 + percent) * F.size(F.array_intersect(left, right)) >= percent * (F.size(left) + F.size(right))


def remaining_links(documents: DataFrame, postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of long lists that ``groups`` (node, component) leaves apart.

    Full sets travel with the lists, so the join itself confirms and returns nothing but links.
    Two members are compared under the rarest key they share, and not again under the others.
    """
    members = postings.filter(F.col("n") > SHORT_LIST).select("key", "n", "a", F.col("a.doc_id").alias("node")) \
        .join(groups, "node", "left").select("key", "n", "a", F.coalesce("component", "node").alias("group"))
    lists = members.groupBy("key", "group").agg(F.count("*").alias("size")) \
        .groupBy("key").agg(F.max_by("group", F.struct("size", "group")).alias("largest"),
                            (F.sum("size") - F.max("size")).alias("outside")) \
        .filter("outside > 0") \
        .select("key", "largest", F.ceil(F.col("outside") / DEALT_MEMBERS).cast("int").alias("parts"))
    members = stored(members.join(lists, "key").withColumn("doc_id", F.col("a.doc_id")), "long-lists")
    posted = postings.groupBy(F.col("a.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("n", "key")).alias("posted"))
    rarer = F.filter("posted", lambda x: (x["n"] < F.col("n")) | ((x["n"] == F.col("n")) & (x["key"] < F.col("key"))))
    members = members.join(_shingles(documents, members.select("doc_id")), "doc_id").join(posted, "doc_id") \
        .withColumn("rarer", F.transform(rarer, lambda x: x["key"]))
    outside = members.filter("group <> largest").select(
        F.xxhash64("key", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).alias("key"), "a", "group",
        F.col("shingles").alias("in_a"), F.col("rarer").alias("rarer_a"))
    everyone = members.select("a", "group", "shingles", "rarer", "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")) \
        .select(F.xxhash64("key", "part").alias("key"), F.col("a").alias("b"), F.col("group").alias("other_group"),
                F.col("shingles").alias("in_b"), F.col("rarer").alias("rarer_b"))
    fresh = (F.col("group") != F.col("other_group")) & _alike(percent) & ~F.arrays_overlap("rarer_a", "rarer_b")
    return _colliding(outside, everyone, fresh & _close("in_a", "in_b", percent)).distinct()


def confirmed(documents: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets reach ``percent``."""
    shingles = _shingles(documents, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    return pairs.join(shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("in_a")), "a") \
        .join(shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("in_b")), "b") \
        .filter(_close("in_a", "in_b", percent)).select("a", "b")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after more ``links`` between nodes, known to ``groups`` or not."""
    links = stored(links, "links")
    nodes = groups.select("node", "component").union(
        links.select("a", "a").union(links.select("b", "b")).join(groups.select(F.col("node").alias("a")), "a", "left_anti")
        .distinct())
    of_a, of_b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    between = links.join(of_a, "a", "left").join(of_b, "b", "left") \
        .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
    onward = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("onward"))
    return nodes.join(onward, "component", "left").select("node", F.coalesce("onward", "component").alias("component"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked when ``100 * shared shingles >= percent * shingles of either``; a group is what
    links connect. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id of the group) and ``kept`` (whether that is this
    document). A text that is null, empty or white space has an empty set and is a group
    of its own. The signature is tuned for 80 percent or more.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("doc_id", "text")
    signed = stored(documents.mapInArrow(
        _signature_batches, "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, "
                            "s0 long, s1 long, s2 long, s3 long"), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    sets = stored(signed.filter("n_shingles > 0").groupBy(*same)
                  .agg(F.min_by(F.struct("doc_id", "keys", "s0", "s1", "s2", "s3"), "doc_id").alias("first"))
                  .select(*same, "first.*"), "distinct-sets")
    postings = stored(posting_lists(sets), "postings")
    pairs = stored(first_pairs(postings, percent), "pairs")
    groups = stored(connected_components(confirmed(documents, pairs, percent)), "groups")
    groups = _merged(groups, remaining_links(documents, postings, groups, percent))
    groups = groups.withColumnRenamed("node", "first_id")
    firsts = sets.select(*same, F.col("doc_id").alias("first_id")).join(groups, "first_id", "left") \
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", *same).join(firsts, same, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
