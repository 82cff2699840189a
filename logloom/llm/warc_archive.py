"""WARC archives of web pages, written and read in chunks.

A payload of more than ``CHUNK_BYTES`` bytes is stored as a first segment and continuation
records, as the WARC standard has it, so that no reader needs room for a whole one. Reading
gives a table of chunks, a row for each record identifier and chunk number. Digests are
computed along: a record of one chunk is digested where it is read, the chunks of a longer one
pass through a task in order, each with the digest of everything up to its end.

Archives are Spark text files whose rows are records: any storage that Spark writes to will do.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Bytes of a payload in one record.
CHUNK_BYTES = 1 << 16
#: Every record begins with this line. No chunk holds it: payloads are cut inside it.
VERSION = "WARC/1.1"
CRLF = "\r\n"

_CHUNKS = "page_id long, chunk_no int, record_type string, refers_to long, payload_bytes long, declared_digest string, data binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of bytes in upper-case base32, five bytes at a time."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunks(payload: Column) -> Column:
    """A text's bytes in pieces of up to ``CHUNK_BYTES``, none of them holding ``VERSION``."""
    parts = F.when(F.contains(payload, F.lit(VERSION)), F.split(payload, r"(?<=WARC)(?=/1\.1)")).otherwise(F.array(payload))

    def cut(part: Column) -> Column:
        data = part.cast("binary")
        last = F.greatest(F.lit(0), F.ceil(F.length(data) / CHUNK_BYTES).cast("int") - 1)
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))

    return F.flatten(F.transform(parts, cut))


def _line(name: str, value: Column | str) -> Column:
    """A header line; none if the value is null."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every page to new archives in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, null html is an
    empty payload, and page ids must be unique. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes only the one with the largest id is stored (a response); the
    others refer to it (revisits). ``captured_at`` is the records' date, such as
    ``2026-01-01T00:00:00Z``.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = base32_sha1(F.col("html").cast("binary"))
    size = F.octet_length("html").cast("long")
    equal = pages.select("page_id", digest.alias("digest"), size.alias("size")).filter(F.col("size") >= min_revisit_bytes)
    stored_as = equal.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = equal.join(stored_as, ["digest", "size"]).filter("page_id <> refers_to").select("page_id", "refers_to")
    records = pages.withColumn("digest", digest).withColumn("size", size).join(revisits, "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    chunks = records.withColumn("chunks", F.when(revisit, F.array(F.lit(b""))).otherwise(_chunks(F.col("html")))) \
        .select("page_id", "url", "digest", "size", "refers_to", F.size("chunks").alias("n"),
                F.posexplode("chunks").alias("chunk_no", "data"))
    first, segmented = F.col("chunk_no") == 0, F.col("n") > 1
    page = F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))
    http = F.when(first, F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                                  _line("Content-Length", F.col("size")), F.lit(CRLF))).otherwise("")
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit(VERSION + CRLF), _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.when(first, page).otherwise(
            F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(":"), F.col("chunk_no"), F.lit(">")))),
        _line("WARC-Date", captured_at),
        _line("WARC-Target-URI", F.replace(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit(VERSION), F.lit("WARC/1%2E1"))),
        _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        _line("WARC-Segment-Number", F.when(segmented, F.col("chunk_no") + 1)),
        _line("WARC-Segment-Origin-ID", F.when(~first, page)),
        _line("WARC-Segment-Total-Length", F.when(~first & (F.col("chunk_no") + 1 == F.col("n")), F.col("size"))),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(http) + F.octet_length("data")), F.lit(CRLF))
    chunks.select(F.concat(header, http, F.col("data").cast("string")).alias("value")) \
        .write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives that :func:`write_archives` wrote.

    One row per record: ``page_id``, ``chunk_no`` (from 0), ``record_type`` (response or
    revisit; null for further chunks), ``refers_to``, ``payload_bytes`` and ``declared_digest``
    (of the whole payload, from the first record) and ``data``.
    """
    records = spark.read.option("lineSep", VERSION + CRLF).text(path).filter("value <> ''")
    header = F.substring_index("value", CRLF + CRLF, 1)
    body = F.substring(F.col("value").cast("binary"), F.octet_length("header") + 5,
                       F.regexp_extract("header", r"(?m)^Content-Length: (\d+)", 1).cast("int"))
    parsed = records.withColumn("header", header).withColumn("body", body)
    identifier = F.regexp_extract("header", r"(?m)^WARC-Record-ID: <urn:page:(-?\d+)(?::(\d+))?>", 1).cast("long")
    chunk_no = F.coalesce(F.regexp_extract("header", r"(?m)^WARC-Segment-Number: (\d+)", 1).try_cast("int") - 1, F.lit(0))
    kind = F.regexp_extract("header", r"(?m)^WARC-Type: (\w+)", 1)
    http = F.when(F.col("chunk_no") == 0, F.substring_index(F.col("body").cast("string"), CRLF + CRLF, 1))
    return parsed.withColumn("chunk_no", chunk_no).withColumn("http", http).select(
        identifier.alias("page_id"), "chunk_no", F.when(F.col("chunk_no") == 0, kind).alias("record_type"),
        F.regexp_extract("header", r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        F.regexp_extract("http", r"(?m)^Content-Length: (\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.nullif(F.regexp_extract("header", r"(?m)^WARC-Payload-Digest: sha1:(\w+)", 1), F.lit("")).alias("declared_digest"),
        F.when(F.col("chunk_no") == 0, F.substring(F.col("body"), F.octet_length("http") + 5, F.length("body")))
        .otherwise(F.col("body")).alias("data"))


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page, digest, size = None, None, 0
    for batch in batches:
        ends, digests = [], []
        for page_id, data in zip(batch.column(0).to_pylist(), batch.column(2)):
            if page_id != page or digest is None:
                page, digest, size = page_id, hashlib.sha1(), 0
            view = data.as_buffer()
            digest.update(view)
            size += view.size
            ends.append(size)
            digests.append(b32encode(digest.digest()).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ends, pa.int64()), pa.array(digests, pa.string())],
                                         names=["page_id", "chunk_no", "end", "digest"])


def running_digests(chunks: DataFrame) -> DataFrame:
    """``page_id``, ``chunk_no``, ``end`` and ``digest``: size and SHA-1 of the payload up to each chunk's end.

    A task holds one batch of chunks at a time, never a whole payload.
    """
    return chunks.select("page_id", "chunk_no", "data").repartition("page_id") \
        .sortWithinPartitions("page_id", "chunk_no").mapInArrow(_running, "page_id long, chunk_no int, end long, digest string")


def read_payloads(chunks: DataFrame) -> DataFrame:
    """One row per page of a chunk table, with sizes and digests taken from the data itself.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A revisit has no data of its own and keeps what its header declares.
    """
    longer = chunks.filter("chunk_no > 0").select("page_id").distinct()
    whole = running_digests(chunks.join(longer, "page_id", "left_semi")).groupBy("page_id") \
        .agg(F.max_by(F.struct("end", "digest"), "chunk_no").alias("whole"))
    revisit = F.col("record_type") == "revisit"
    firsts = chunks.filter("chunk_no = 0").select(
        "page_id", "record_type", "refers_to",
        F.when(revisit, F.col("payload_bytes")).otherwise(F.length("data")).cast("long").alias("own_bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(base32_sha1(F.col("data"))).alias("own_digest"))
    return firsts.join(whole, "page_id", "left").select(
        "page_id", F.coalesce("whole.end", "own_bytes").alias("payload_bytes"),
        F.coalesce("whole.digest", "own_digest").alias("payload_digest"), "record_type", "refers_to")
