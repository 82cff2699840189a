"""Batch jobs over the stored log: reading, auditing, numbering, formatting and codecs.

Every job reads ``log_records`` (or ``wire_records``) from ``base_dir``. Replayed
writes store some records twice with identical columns, so jobs whose answer depends
on record counts keep one row per (topic, partition, offset) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import changelog, records as rec
from logloom.functions import routing
from logloom.plans.common import CHANGELOG_TOPIC, KEYED_TOPIC, log_table, records
from logloom.session import new_work_dir
from logloom.sinks.log import write_log
from logloom.sources import log as logsrc
from logloom.sources.tables import read_path, read_table

SUBSCRIBED_TOPICS = ["test", "stream-in"]
ASSIGNED_PARTITIONS = [0, 1, 2]
REPLAY_PARTITION = 1
REPLAY_START = 100
PAGE_PARTITION = 0
PAGE_START = 100
PAGE_SIZE = 5
CHUNK_SIZE = 5
HOT_KEYS = 10
HASH_PARTITIONS = 2

# One row per stored record.
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM log_records"

LOG_DEDUP_SQL = DISTINCT_RECORDS_SQL

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

KEY_PARTITION_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records WHERE "key" IS NOT NULL)
SELECT topic, "key", count(DISTINCT "partition") AS partitions, count(*) AS records
FROM r GROUP BY topic, "key" HAVING count(DISTINCT "partition") >= 2
"""

HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (SELECT topic, "key", count(*) AS records FROM r WHERE "key" IS NOT NULL GROUP BY topic, "key"),
ranked AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS INTEGER) AS rank,
                  "key", records FROM k)
SELECT ranked.topic, rank, "key", records, records / total AS share
FROM ranked JOIN t USING (topic) WHERE rank <= 10
"""

PARTITION_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records),
p AS (SELECT topic, "partition", count(*) AS records, count(DISTINCT "key") AS distinct_keys,
             count(*) FILTER (WHERE "key" IS NULL) AS null_keys FROM r GROUP BY topic, "partition")
SELECT topic, "partition", records, distinct_keys, null_keys,
       records / sum(records) OVER (PARTITION BY topic) AS share FROM p
"""

TOPIC_LISTING_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") + 1 AS next_offset
FROM log_records GROUP BY topic, "partition"
"""

LOG_SUBSCRIBE_SQL = "SELECT DISTINCT * FROM log_records WHERE topic IN ('test', 'stream-in')"

ASSIGNED_CONSUME_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value FROM log_records
WHERE topic = 'test' AND "partition" IN (0, 1, 2)
"""

LOG_REPLAY_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value FROM log_records
WHERE topic = 'test' AND "partition" = 1 AND "offset" >= 100
"""

SEEK_PAGE_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM log_records
           WHERE topic = 'test' AND "partition" = 0 AND "offset" >= 100 ORDER BY "offset" LIMIT 5)
SELECT *, max("offset") OVER () + 1 AS next_offset FROM p
"""

CHUNK_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT topic, "partition", "offset",
       (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 5 AS chunk
FROM o
"""

FORMAT_LINES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM log_records)
SELECT topic, "partition", "offset",
       'partition = ' || "partition" || ', offset = ' || "offset" || ', key = ' || coalesce("key", 'null')
         || ', value = ' || coalesce(value, 'null') AS record_line,
       'topic=' || topic || ',partition=' || "partition" || ',offset=' || "offset" || ',key='
         || coalesce("key", 'null') || ',value=' || coalesce(value, 'null') AS receipt_line,
       coalesce("key", 'null') || ':' || coalesce(value, 'null') AS pair_line
FROM r
"""

ENCODE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", encode("key") AS "key", encode(value) AS value FROM log_records
"""

ROUTE_BY_KEY_SUFFIX_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records WHERE topic = 'test'),
x AS (SELECT *, CASE WHEN "key" IS NULL OR NOT starts_with("key", 'key-') THEN 0
                     WHEN regexp_full_match(substr("key", 5), '[+-]?[0-9]+')
                     THEN TRY_CAST(substr("key", 5) AS INTEGER) % 2 END AS r FROM r)
SELECT topic, "partition", "offset", "key", CASE WHEN r >= 0 THEN r END AS routed,
       coalesce(r, -1) < 0 AS error FROM x
"""

ROUTE_BY_KEY_HASH_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records)
SELECT topic, "partition", "offset", "key",
       CAST(CAST(('0x' || substr(md5(coalesce("key", "partition" || ':' || "offset")), 1, 8)) AS UBIGINT) % 2 AS INTEGER) AS routed
FROM r
"""

LATEST_BY_KEY_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_records WHERE topic = 'test' AND "key" IS NOT NULL),
l AS (SELECT "key", value, row_number() OVER (PARTITION BY "key" ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM r)
SELECT "key", value FROM l WHERE rn = 1 AND value IS NOT NULL
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts FROM log_records),
m AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts FROM r)
SELECT topic, "partition", "offset", ts, watermark_ts,
       (epoch_us(watermark_ts) - epoch_us(ts)) / 1e6 AS late_by_seconds
FROM m WHERE ts < watermark_ts
"""

REPLAY_RUNS_SQL = """
WITH s AS (SELECT topic, "partition", "offset", count(*) AS n FROM log_records GROUP BY ALL),
a AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS r_all FROM s),
d AS (SELECT *, r_all - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run
      FROM a WHERE n > 1)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS extra_copies
FROM d GROUP BY topic, "partition", run
"""

KEY_ORDER_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", ts FROM log_records WHERE "key" IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition", "key" ORDER BY "offset") AS prev_ts FROM r)
SELECT topic, "partition", "key", count(*) AS inversions FROM l WHERE ts < prev_ts GROUP BY ALL
"""

TOPIC_TRAFFIC_SQL = """
SELECT topic, "partition", hour, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS bytes
FROM (SELECT DISTINCT topic, "partition", "offset", time_bucket(INTERVAL 1 hour, ts) AS hour,
             coalesce(strlen("key"), 0) + coalesce(strlen(value), 0) AS bytes FROM log_records)
GROUP BY topic, "partition", hour
"""

APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT topic, "partition", CAST(count(DISTINCT "key") AS DOUBLE) AS distinct_keys
FROM log_records GROUP BY topic, "partition"
"""


def log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop replayed copies and write the clean log partitioned by topic and partition.

    Returns the written log read back from its new location.
    """
    target = new_work_dir(spark, "log-dedup")
    write_log(logsrc.dedupe_records(log_table(spark, base_dir)), target)
    return read_path(spark, target, schemas.LOG).select(*schemas.LOG.fieldNames())


def topic_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and bytes per topic partition and hour, to find peaks and size topics."""
    return rec.traffic(log_table(spark, base_dir))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of missing offsets inside each partition."""
    return rec.offset_gaps(log_table(spark, base_dir))


def key_partition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose records lie in more than one partition of a topic."""
    return rec.key_partition_audit(records(spark, base_dir, columns=["key"]))


def hot_keys_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten keys with most records per topic and their share of the topic."""
    return rec.hot_keys(records(spark, base_dir, columns=["key"]), HOT_KEYS)


def partition_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct keys, null keys and share per topic partition."""
    return rec.partition_balance(records(spark, base_dir, columns=["key"]))


def topic_listing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics and partitions present, with record count and first and next offset."""
    return rec.log_profile(log_table(spark, base_dir))


def log_subscribe(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records of the subscribed topics, every partition."""
    return logsrc.dedupe_records(logsrc.subscribe(log_table(spark, base_dir), SUBSCRIBED_TOPICS))


def assigned_consume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of explicitly assigned partitions only; a partition with no records adds none."""
    chosen = logsrc.assign(log_table(spark, base_dir), KEYED_TOPIC, ASSIGNED_PARTITIONS)
    return logsrc.dedupe_records(logsrc.record_columns(chosen))


def log_replay_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """One partition replayed from a start offset (inclusive) to its end."""
    chosen = logsrc.seek(log_table(spark, base_dir), KEYED_TOPIC, REPLAY_PARTITION, REPLAY_START)
    return logsrc.dedupe_records(logsrc.record_columns(chosen))


def seek_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One page of at most five records after a seek, with the position after the page."""
    chosen = logsrc.seek(log_table(spark, base_dir), KEYED_TOPIC, PAGE_PARTITION, PAGE_START)
    return rec.page(logsrc.record_columns(chosen), PAGE_SIZE)


def chunk_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partition cut into offset-ordered chunks of at most five records."""
    offsets = rec.distinct_offsets(log_table(spark, base_dir))
    return rec.chunk_records(offsets, CHUNK_SIZE).select("topic", "partition", "offset", "chunk")


def format_record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record as a record line, a receipt line and a key:value line."""
    return rec.format_lines(records(spark, base_dir, columns=["key", "value"]))


def encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """String keys and values as UTF-8 wire bytes."""
    return rec.encode_records(records(spark, base_dir, columns=["key", "value"]))


def decode_wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire bytes decoded to text or longs; malformed records are also written to a quarantine.

    ``wire_records`` holds each (topic, partition, offset) once, so no dedup shuffle is needed.
    """
    wire = read_table(spark, base_dir, "wire_records")
    wire.where(changelog.malformed()).write.parquet(new_work_dir(spark, "wire-quarantine"))
    return changelog.decode_wire(wire).drop("ts")


def counts_from_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current count per word from the encoded changelog; skipped records are reported."""
    wire = read_table(spark, base_dir, "wire_records").where(F.col("topic") == CHANGELOG_TOPIC)
    kept, skipped = changelog.changelog_records(wire)
    skipped.write.parquet(new_work_dir(spark, "changelog-skipped"))
    return changelog.fold_counts(kept)


def latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value per key of the keyed topic; a null latest value deletes the key.

    Copies of a record are identical, so the fold needs no dedup shuffle first.
    """
    keyed = logsrc.subscribe(log_table(spark, base_dir), [KEYED_TOPIC])
    return changelog.latest_by_key(keyed, "key", ["ts", "partition", "offset"])


def route_by_key_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The suffix router's partition per keyed record, flagging keys it cannot route."""
    keyed = records(spark, base_dir, [KEYED_TOPIC], ["key"])
    return routing.route_by_key_suffix(keyed, on_error="flag")


def route_by_key_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """A hash-of-key partition per record, so equal keys stay together."""
    return routing.route_by_key_hash(records(spark, base_dir, columns=["key"]), HASH_PARTITIONS)


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose producer time runs behind an earlier offset of their partition, and by how much."""
    return rec.late_records(records(spark, base_dir, columns=["ts"]))


def key_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose records run backwards in producer time within a partition, with the count."""
    return rec.key_order_audit(records(spark, base_dir, columns=["key", "ts"]))


def replay_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of records that a replayed write stored more than once."""
    return rec.replay_runs(log_table(spark, base_dir).select("topic", "partition", "offset"))


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct non-null keys per topic partition.

    Replayed copies repeat keys already counted, so no dedup shuffle is needed.
    """
    return (log_table(spark, base_dir).groupBy("topic", "partition")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")))
