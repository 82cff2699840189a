"""How late records are by producer time, kept current while they stream in.

A record is late if one with a smaller offset in its partition has a larger time. Offsets decide,
not the order of arrival, so a record that arrives late may turn any later one into a late one.

The state of a block of offsets holds the times of its records, ten bytes each. After a batch, the
blocks it touched tell their own figures and which times are in order within the block. What the
blocks before add is one number, their largest time: it overtakes the block's in-order times below
it. Blocks are counted anew only if that number or the block itself has changed, and only the
batches that hold such blocks are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logloom.operators.numbering import offset_block
from logloom.session import ship_package
from logloom.streaming.batches import newest_batch, read_batches, read_rows, write_batch, write_rows

#: Offsets in one block.
BLOCK = 1 << 15
KEY = ["topic", "partition", "block"]
_KEY_FIELDS = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
               T.StructField("block", T.LongType())]
#: A block's own figures; times are microseconds.
BLOCKS = T.StructType([*_KEY_FIELDS, *[T.StructField(c, T.LongType()) for c in (
    "records", "late", "lateness", "first", "least", "most")], T.StructField("version", T.LongType())])
IN_ORDER = T.StructType([*_KEY_FIELDS, T.StructField("in_order", T.ArrayType(T.LongType()))])
#: How many of a block's in-order times lie below the largest time before the block.
OVERTAKEN = T.StructType([*_KEY_FIELDS, *[T.StructField(c, T.LongType()) for c in ("version", "before", "overtaken")]])
LATENESS = T.StructType([*_KEY_FIELDS[:2], *[T.StructField(c, T.LongType()) for c in (
    "records", "late_records", "max_lateness_us")]])


def block_figures(times: np.ndarray) -> dict:
    """Figures of a block's times, which stand in offset order."""
    top = np.maximum.accumulate(times)
    behind = np.append(0, np.maximum(top[:-1] - times[1:], 0))
    return {"records": len(times), "late": int((behind > 0).sum()), "lateness": int(behind.max()),
            "first": int(times[0]), "least": int(times.min()), "most": int(top[-1]), "in_order": times[behind == 0].tolist()}


def _add_times(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    places, times = (np.frombuffer(b, t) for b, t in zip(state.get, (np.uint16, np.int64))) if state.exists \
        else (np.zeros(0, np.uint16), np.zeros(0, np.int64))
    for records in batches:
        places = np.append(places, (records["offset"] % BLOCK).to_numpy(np.uint16))
        times = np.append(times, records["us"].to_numpy(np.int64))
        places, rows = np.unique(places, return_index=True)
        times = times[rows]
    state.update((places.tobytes(), times.tobytes()))
    yield pd.DataFrame([dict(zip(KEY, key)) | block_figures(times)])


def start_lateness(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each partition's records, late records and largest lateness after each batch."""
    ship_package(log.sparkSession)
    times = log.select("topic", "partition", "offset", F.unix_micros("ts").alias("us"),
                       offset_block(F.col("offset"), BLOCK).alias("block"))
    fields = T.StructType([*BLOCKS.fields[:-1], IN_ORDER["in_order"]])
    touched = times.groupBy(*KEY).applyInPandasWithState(
        _add_times, fields, "places binary, times binary", "update", GroupStateTimeout.NoTimeout)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.select(*KEY, "in_order"), f"{out}/in-order", batch_id)
            write_rows(batch.drop("in_order").withColumn("version", F.lit(batch_id).cast("long")), f"{out}/blocks", batch_id, KEY)
        finally:
            batch.unpersist()
        _add_up(batch.sparkSession, out, batch_id)

    writer = touched.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).foreachBatch(emit).start()


def _add_up(spark: SparkSession, out: str, batch_id: int) -> None:
    """Count anew what blocks add to each other, and write the figures of all partitions."""
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read_rows(spark, f"{out}/blocks", BLOCKS, KEY, before=batch_id + 1) \
        .withColumn("before", F.max("most").over(earlier))
    reached = blocks.where(F.col("before") > F.col("first"))
    known = read_rows(spark, f"{out}/overtaken", OVERTAKEN, KEY, before=batch_id)
    stale = reached.select(*KEY, "version", "before").join(known, [*KEY, "version", "before"], "left_anti").persist()
    try:
        versions = [r.version for r in stale.select("version").distinct().collect()]
        times = read_batches(spark, f"{out}/in-order", IN_ORDER, only=versions).withColumnRenamed("batch", "version")
        counted = stale.join(times, [*KEY, "version"]).select(
            *KEY, "version", "before", F.size(F.filter("in_order", lambda t: t < F.col("before"))).cast("long").alias("overtaken"))
        write_rows(counted, f"{out}/overtaken", batch_id, KEY)
    finally:
        stale.unpersist()
    added = read_rows(spark, f"{out}/overtaken", OVERTAKEN, KEY, before=batch_id + 1)
    whole = blocks.join(added, [*KEY, "version", "before"], "left")
    write_batch(whole.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.sum(F.col("late") + F.coalesce("overtaken", F.lit(0))).alias("late_records"),
        F.max(F.greatest("lateness", F.col("before") - F.col("least"))).alias("max_lateness_us")), f"{out}/lateness", batch_id)


def read_lateness(spark: SparkSession, out: str) -> DataFrame:
    """The figures after the latest batch."""
    return newest_batch(spark, f"{out}/lateness", LATENESS)
