"""Exact copies among documents, found with counting quotient filters and confirmed on the texts.

A filter holds short fingerprints with their counts: the upper bits of a fingerprint, its
quotient, are a place in a bitmap, and only the lower bits, its remainder, are stored, sorted
within their quotient. Every task builds filters of its own fingerprints, one for each slice of
the range of fingerprints. The filters of a slice merge without loss, by their sorted
remainders, and show which fingerprints occur more than once. Only documents with such a
fingerprint have their texts compared, byte by byte; all others are known to be alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.tables import stored
from logloom.session import ship_package

#: Bits of a fingerprint besides those of its slice, and fingerprints that a slice holds on average, at most.
QUOTIENT_BITS, REMAINDER_BITS, SLICE_ROWS = 12, 32, 1 << 17
_INNER_BITS = QUOTIENT_BITS + REMAINDER_BITS
_FILTER = "slice long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """A filter of sorted, distinct fingerprints below 2**(``QUOTIENT_BITS`` + ``REMAINDER_BITS``).

    ``occupied`` marks quotients in use, ``run_ends`` the last remainder of each quotient, and
    ``repeated`` the fingerprints whose count is above one; only those have an entry in ``counts``.
    """
    quotients = fingerprints >> np.uint64(REMAINDER_BITS)
    occupied = np.zeros(1 << QUOTIENT_BITS, bool)
    occupied[quotients] = True
    repeated = counts > 1
    return {"occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            "remainders": fingerprints.astype(np.uint32).tobytes(),
            "repeated": np.packbits(repeated).tobytes(),
            "counts": counts[repeated].astype(np.int64).tobytes()}


def read_filter(parts: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    def bits(name: str) -> np.ndarray:
        return np.unpackbits(np.frombuffer(parts[name], np.uint8)).astype(bool)

    remainders = np.frombuffer(parts["remainders"], np.uint32)
    ends = np.flatnonzero(bits("run_ends")[:len(remainders)])
    quotients = np.repeat(np.flatnonzero(bits("occupied")), np.diff(ends, prepend=-1)).astype(np.uint64)
    counts = np.ones(len(remainders), np.int64)
    counts[bits("repeated")[:len(remainders)]] = np.frombuffer(parts["counts"], np.int64)
    return (quotients << np.uint64(REMAINDER_BITS)) | remainders, counts


def merge_filters(filters: list[dict[str, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all filters, sorted, with their counts added up."""
    runs = [read_filter(f) for f in filters]
    fingerprints, counts = (np.concatenate(side) for side in zip(*runs))
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts[order], first)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters of a task's fingerprints, one for each slice."""
    parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
    slices = values >> np.uint64(_INNER_BITS)
    begins = np.flatnonzero(np.diff(slices, prepend=~slices[:1]))
    for begin, end in zip(begins, [*begins[1:], len(values)]):
        inside = values[begin:end] & np.uint64((1 << _INNER_BITS) - 1)
        yield pa.RecordBatch.from_pylist([{"slice": int(slices[begin]), **build_filter(inside, counts[begin:end])}])


def _repeated(table: pa.Table) -> pa.Table:
    """The fingerprints that occur more than once in a slice."""
    fingerprints, counts = merge_filters(table.to_pylist())
    found = fingerprints[counts > 1] | np.uint64(table.column("slice")[0].as_py() << _INNER_BITS)
    return pa.table({"fingerprint": found.view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` for all that occur more than once in the only column of ``fingerprints``."""
    return fingerprints.mapInArrow(_filters, _FILTER).groupBy("slice").applyInArrow(_repeated, "fingerprint long")


def slice_bits(rows: int) -> int:
    """Bits that number the slices for so many documents.

    Fingerprints get longer with it, so that a text shares its own with a different one about once
    in a hundred million texts, however many there are.
    """
    return min(64 - QUOTIENT_BITS - REMAINDER_BITS, (max(rows - 1, 0) // SLICE_ROWS).bit_length())


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer()).digest() for text in texts], pa.binary())


def _row_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), _digests(_lowered(batch.column(1)))], names=["id", "digest"])


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one row, with their largest id and their number."""
    for batch in batches:
        texts = pa.table({"id": batch.column(0), "text": _lowered(batch.column(1))}) \
            .group_by("text", use_threads=False).aggregate([("id", "max"), ([], "count_all")]).combine_chunks()
        if texts.num_rows:
            text = texts.column("text").chunk(0)
            yield pa.RecordBatch.from_arrays(
                [_digests(text), text, texts.column("id_max").chunk(0), texts.column("count_all").chunk(0)],
                names=["digest", "text", "last", "n"])


def _fingerprint(bits: int) -> Column:
    """The first bits of a digest."""
    return F.shiftrightunsigned(F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long"), 64 - bits)


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, keep_id, group_size, kept, text_sha256)`` for every row of ``documents``.

    Texts are equal if they are identical once A-Z are lower-cased; a null text counts as empty.
    Of equal texts the one with the largest key stays, and ``keep_id`` names it. Rows that share
    text and key are kept or dropped together. A row without a key is kept only if no equal text
    has one. Other columns are ignored; no rows give none.

    Hot texts are counted once for each batch before they move, so one text may make up most rows.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = documents.schema["id"].dataType.simpleString()
    rows = stored(documents.mapInArrow(_row_digests, f"id {id_type}, digest binary"), "digests")
    fingerprint = _fingerprint(slice_bits(rows.count()) + _INNER_BITS).alias("fingerprint")
    repeated = stored(repeated_fingerprints(rows.select(fingerprint)), "repeated")
    texts = documents.mapInArrow(_distinct_texts, f"digest binary, text string, last {id_type}, n long") \
        .select("*", fingerprint).join(repeated, "fingerprint")
    # grouping by the texts themselves compares their bytes; a digest then stands for one text
    groups = texts.groupBy("digest", "text").agg(F.max("last").alias("last"), F.sum("n").alias("n")) \
        .groupBy("digest").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.count("*").alias("texts")) \
        .select("digest", "n", F.when(F.col("texts") == 1, F.col("last"))
                .otherwise(F.raise_error(F.lit("two texts share a digest"))).alias("last"))
    alone = F.col("n").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("last"))
    return rows.join(stored(groups, "copies"), "digest", "left").select(
        F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
