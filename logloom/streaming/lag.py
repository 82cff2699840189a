"""Consumer lag kept current while commits and records stream in at their own pace.

Both streams feed one query, so one checkpoint holds the progress of both. A batch adds the
offsets of its records, as bitmaps, and the latest commits among its own to two folded tables;
the lag is worked out from those. Either stream may be ahead: a position waits for records of
its partition, and an older commit that arrives late never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logloom.operators import offsets
from logloom.streaming.batches import newest_batch, read_changes, write_batch, write_changes

COMMIT_COLUMNS = [*offsets.POSITION_KEY, "next_offset", "committed_at", "commit_id"]
BLOCKS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("block", T.LongType()), T.StructField("bits", T.BinaryType()), T.StructField("last", T.LongType())])
COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()), T.StructField("commit_id", T.LongType())])
LAG = T.StructType([
    *COMMITS.fields[:4], T.StructField("end_offset", T.LongType()), T.StructField("lag", T.LongType()),
    T.StructField("pending", T.LongType())])


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return (blocks.groupBy("topic", "partition", "block")
            .agg(F.bitmap_or_agg("bits").alias("bits"), F.max("last").alias("last")))


def _latest_commits(commits: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("next_offset", "committed_at", "commit_id"), F.struct("committed_at", "commit_id"))
    return commits.groupBy(*offsets.POSITION_KEY).agg(latest.alias("_l")).select(*offsets.POSITION_KEY, "_l.*")


def start_consumer_lag(log: DataFrame, commits: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write every group's current lag after each batch of either stream."""
    both = log.select("topic", "partition", "offset").unionByName(
        commits.select(*COMMIT_COLUMNS), allowMissingColumns=True)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_changes(offsets.offset_bitmaps(batch.where("offset is not null")), f"{out}/blocks", batch_id, _merge_blocks)
            write_changes(_latest_commits(batch.where("commit_id is not null")), f"{out}/commits", batch_id, _latest_commits)
        finally:
            batch.unpersist()
        current = offsets.lag_on_bitmaps(
            read_changes(spark, f"{out}/blocks", BLOCKS, _merge_blocks, batch_id + 1),
            read_changes(spark, f"{out}/commits", COMMITS, _latest_commits, batch_id + 1))
        write_batch(current, f"{out}/lag", batch_id)

    writer = both.writeStream.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).foreachBatch(emit).start()


def read_consumer_lag(spark: SparkSession, out: str) -> DataFrame:
    """The lag after the latest batch."""
    return newest_batch(spark, f"{out}/lag", LAG)
