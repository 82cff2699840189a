"""Producing jobs: routed appends with receipts, all-or-nothing batches, and partition growth.

The records to send are the keyed topic's own stored records, once each, in send
order (ts, then partition, then offset). Appends go to a fresh log folder under the
checkpoint root; end offsets come from the stored log the records continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions import routing
from logloom.operators import produce
from logloom.operators.numbering import offset_block, rank_in_order, with_range_blocks
from logloom.plans.common import KEYED_TOPIC, log_table, records
from logloom.session import new_work_dir, stored
from logloom.sinks.log import write_log
from logloom.sources.tables import read_path
from logloom.streaming.batches import read_batches, write_batch

BATCH_SIZE = 10
GROW_PARTITIONS = 4

SEND_ORDER = ["ts", "src_partition", "src_offset"]

# The suffix router over the keyed topic's records in send order (shared by the checks below).
ROUTED_SEND_ORDER_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", value, ts FROM log_records WHERE topic = 'test'),
x AS (SELECT *, CASE WHEN "key" IS NULL OR NOT starts_with("key", 'key-') THEN 0
                     WHEN regexp_full_match(substr("key", 5), '[+-]?[0-9]+')
                     THEN TRY_CAST(substr("key", 5) AS INTEGER) % 2 END AS r FROM r)
SELECT *, CASE WHEN r >= 0 THEN r END AS routed,
       row_number() OVER (ORDER BY ts, "partition", "offset") AS send_rank FROM x
"""

LOG_ENDS_SQL = """
SELECT "partition", max("offset") + 1 AS e FROM log_records WHERE topic = 'test' GROUP BY "partition"
"""

KEYED_PRODUCE_SQL = f"""
WITH s AS ({ROUTED_SEND_ORDER_SQL}), e AS ({LOG_ENDS_SQL})
SELECT 'test' AS topic, s.routed AS "partition",
       coalesce(e.e, 0) + row_number() OVER (PARTITION BY s.routed ORDER BY s.send_rank) - 1 AS "offset",
       s."key", s.value
FROM s LEFT JOIN e ON e."partition" = s.routed WHERE s.routed IS NOT NULL
"""

ATOMIC_PRODUCE_SQL = f"""
WITH s AS (SELECT *, (send_rank - 1) // 10 AS batch FROM ({ROUTED_SEND_ORDER_SQL})),
ok AS (SELECT * FROM s WHERE batch NOT IN (SELECT batch FROM s WHERE routed IS NULL)),
e AS ({LOG_ENDS_SQL})
SELECT ok.batch, 'test' AS topic, ok.routed AS "partition",
       coalesce(e.e, 0) + row_number() OVER (PARTITION BY ok.routed ORDER BY ok.send_rank) - 1 AS "offset",
       ok."key", ok.value
FROM ok LEFT JOIN e ON e."partition" = ok.routed
"""

PARTITION_GROW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key", value FROM log_records WHERE topic = 'test'),
h AS (SELECT *, CAST(CAST(('0x' || substr(md5(coalesce("key", "partition" || ':' || "offset")), 1, 8)) AS UBIGINT) % 4
                     AS INTEGER) AS np FROM r)
SELECT topic, np AS "partition",
       row_number() OVER (PARTITION BY np ORDER BY "partition", "offset") - 1 AS "offset",
       "key", value, "partition" AS source_partition, "offset" AS source_offset
FROM h
"""


def _send_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return (records(spark, base_dir, [KEYED_TOPIC], ["key", "value", "ts"])
            .withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"}))


def _receipts(df: DataFrame, topic: str) -> DataFrame:
    return df.select(F.lit(topic).alias("topic"), F.col("routed").alias("partition"),
                     F.col("new_offset").alias("offset"), "key", "value")


def keyed_produce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route keyed records by key suffix and append them after the topic's end; return receipts.

    Unroutable records are written to a quarantine with the reason instead.
    """
    work = new_work_dir(spark, "keyed-produce")
    ends = produce.end_offsets(log_table(spark, base_dir), KEYED_TOPIC)
    # Several actions read the routed records; materialize them once.
    routed = routing.route_by_key_suffix(_send_records(spark, base_dir), on_error="flag").checkpoint(eager=True)
    (routed.where("error").withColumn("reason", F.lit("unroutable key"))
     .write.parquet(f"{work}/quarantine"))
    good = with_range_blocks(routed.where(~F.col("error")), SEND_ORDER)
    numbered = produce.assign_offsets(good, ends, "routed", SEND_ORDER, {"_b": F.col("_block")})
    write_log(_receipts(numbered, KEYED_TOPIC), f"{work}/log")
    return read_path(spark, f"{work}/log", schemas.LOG).select("topic", "partition", "offset", "key", "value")


def atomic_produce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append in all-or-nothing batches of ten: a batch with an unroutable record adds nothing.

    All good batches are published together: readers only open folders whose write has
    finished, so they see the whole append or none of it. Failed batches are listed in their own table.
    """
    work = new_work_dir(spark, "atomic-produce")
    ends = produce.end_offsets(log_table(spark, base_dir), KEYED_TOPIC)
    send = with_range_blocks(stored(_send_records(spark, base_dir), "to-send"), SEND_ORDER)
    ranked = rank_in_order(send.withColumn("_all", F.lit(KEYED_TOPIC)), ["_all"], SEND_ORDER,
                           {"_b": F.col("_block")}, out="_send_rank")
    batched = ranked.withColumn("batch", F.floor((F.col("_send_rank") - 1) / F.lit(BATCH_SIZE)).cast("long"))
    # The batch numbers and routes feed several actions; materialize them once.
    routed = routing.route_by_key_suffix(batched, on_error="flag").checkpoint(eager=True)
    committed, failed = produce.atomic_batches(routed)
    failed.write.parquet(f"{work}/failed-batches")
    numbered = produce.assign_offsets(committed, ends, "routed", SEND_ORDER, {"_b": F.col("_block")})
    out = numbered.select(F.col("batch").alias("send_batch"), *[c.alias(n) for c, n in zip(
        [F.lit(KEYED_TOPIC), F.col("routed"), F.col("new_offset"), F.col("key"), F.col("value")],
        ["topic", "partition", "offset", "key", "value"])])
    write_batch(out.repartitionByRange("topic", "partition", "offset").sortWithinPartitions("topic", "partition", "offset"),
                f"{work}/log", 0, partition_by=["topic", "partition"])
    written = read_batches(spark, f"{work}/log", out.schema)
    return written.select(F.col("send_batch").alias("batch"), "topic", "partition", "offset", "key", "value")


def partition_grow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the keyed topic into a new log with four hash-routed partitions.

    New offsets run 0, 1, 2, ... per new partition in (source partition, source offset)
    order, so order per key within each source partition is kept.
    """
    recs = records(spark, base_dir, [KEYED_TOPIC], ["key", "value"])
    routed = routing.route_by_key_hash(recs, GROW_PARTITIONS)
    moved = routed.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
    numbered = rank_in_order(moved, ["routed"], ["source_partition", "source_offset"],
                             {"_sp": F.col("source_partition"),
                              "_blk": offset_block(F.col("source_offset"))}, out="_rank")
    new_log = numbered.select("topic", F.col("routed").alias("partition"),
                              (F.col("_rank") - 1).alias("offset"), "key", "value",
                              "source_partition", "source_offset")
    target = new_work_dir(spark, "partition-grow")
    write_log(new_log, target)
    return (spark.read.schema(new_log.schema).parquet(target)
            .select("topic", "partition", "offset", "key", "value", "source_partition", "source_offset"))
