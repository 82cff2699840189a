"""Micro-batch outputs that survive retries and restarts, and a helper to run a query to the end.

``foreachBatch`` is at-least-once: after a failure Spark replays a batch with the same
id and the same input. Each batch therefore writes to its own folder named by batch id,
and a folder whose write already committed (``_SUCCESS`` present) is left as it is, so
a replay changes nothing. Readers only read committed batch folders, so they never see
part of a batch.

Some outputs are tables that a stream keeps current: a batch writes the rows that changed, and
a row replaces earlier ones of its key. Folding all folders would take longer and longer, so
every ``SNAPSHOT_EVERY`` batches the folded table is written as a snapshot. A reader takes the
newest snapshot and the folders after it, whatever the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.numbering import rank_in_order

SNAPSHOT_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={int(batch_id):012d}"


def committed_batches(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Ids of the batch folders under ``root`` whose write committed, optionally only those after a batch."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    ids = sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))
    return [i for i in ids if i > after and path_exists(spark, f"{batch_path(root, i)}/_SUCCESS")]


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> bool:
    """Write one micro-batch's output to its own folder; a committed folder is kept as is.

    Returns False when the batch had already been written (a replay). A folder left
    without ``_SUCCESS`` by a failed attempt of this same batch is rewritten.
    """
    spark = df.sparkSession
    target = batch_path(root, batch_id)
    if path_exists(spark, f"{target}/_SUCCESS"):
        return False
    writer = df.write.mode("overwrite" if path_exists(spark, target) else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 after: int = -1, only: Sequence[int] | None = None) -> DataFrame:
    """The committed batch folders under ``root`` (optionally only those before or after a batch,
    or the named ones) as one table, with a ``batch`` column holding the batch id; no other folder is opened."""
    ids = [i for i in committed_batches(spark, root, after)
           if (before is None or i < before) and (only is None or i in only)]
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not ids:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*[batch_path(root, i) for i in ids])


def newest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The output of the latest committed batch."""
    return read_batches(spark, root, schema, only=committed_batches(spark, root)[-1:]).drop("batch")


def _snapshots(root: str) -> str:
    return f"{root}-snapshots"


def _latest(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def fold(changes: DataFrame) -> DataFrame:
        others = [c for c in changes.columns if c not in (*key, "batch")]
        return (changes.groupBy(*key).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
                .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]))
    return fold


def write_changes(changes: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's changes to a table that ``fold`` makes of all changes.

    ``fold`` gets changes with their ``batch``, returns the columns of ``changes``, and must give
    the same when some of its input was folded before.
    """
    write_batch(changes, root, batch_id)
    spark = changes.sparkSession
    done = committed_batches(spark, _snapshots(root))
    if len(committed_batches(spark, root, after=done[-1] if done else -1)) >= SNAPSHOT_EVERY:
        write_batch(read_changes(spark, root, changes.schema, fold, batch_id + 1), _snapshots(root), batch_id)


def read_changes(spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame],
                 before: int | None = None) -> DataFrame:
    """The folded table as it is now, or as it was before a batch."""
    done = [b for b in committed_batches(spark, _snapshots(root)) if before is None or b < before]
    newest = done[-1] if done else -1
    changes = read_batches(spark, root, schema, before, after=newest)
    if done:
        changes = changes.unionByName(read_batches(spark, _snapshots(root), schema, newest + 1, after=newest - 1))
    return fold(changes).select(*schema.fieldNames())


def write_rows(rows: DataFrame, root: str, batch_id: int, key: Sequence[str]) -> None:
    """Replace the rows of the keys in ``rows``, which has at most one row per key."""
    write_changes(rows, root, batch_id, _latest(key))


def read_rows(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str],
              before: int | None = None) -> DataFrame:
    """The rows of a table written by :func:`write_rows`, as they are now or were before a batch."""
    return read_changes(spark, root, schema, _latest(key), before)


def run_until_done(start: Callable[[], StreamingQuery]) -> None:
    """Start a query (normally with an ``availableNow`` trigger) and wait for it to finish."""
    query = start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def pause_after_step(query: StreamingQuery) -> None:
    """Stop a continuously running query once it has finished a micro-batch."""
    try:
        while query.isActive and not query.recentProgress:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


HASH_BLOCKS = 1024

ENDS_OUT = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("end", T.LongType())])


def append_with_offsets(batch: DataFrame | None, out: str, batch_id: int, order_cols: list[str],
                        blocks: dict | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Append one micro-batch to a file topic under ``out/log``, numbering each partition's
    records from the end left by the committed batches before it, then record the new
    ends under ``out/ends`` (a few rows per batch, so no batch rescans the topic).

    ``batch`` has a ``partition`` column; records are numbered in ``order_cols`` order,
    cut into ``blocks`` (see ``rank_in_order``); without ``blocks`` the order inside the
    batch is taken as free and records are numbered by a hash of ``order_cols``.
    A replayed batch reads the same ends and gets the same offsets. When the records of
    ``batch_id`` were already written (a replay after a failure between the two writes),
    they are read back (``batch`` may then be None, given ``schema``) and only the ends
    are completed. Returns the batch's records with their offsets.
    """
    spark = SparkSession.getActiveSession() if batch is None else batch.sparkSession
    if path_exists(spark, f"{batch_path(f'{out}/log', batch_id)}/_SUCCESS"):
        if schema is None:
            schema = T.StructType([*batch.schema.fields, T.StructField("offset", T.LongType())])
        numbered = read_batches(spark, f"{out}/log", schema).where(F.col("batch") == batch_id).drop("batch")
    else:
        ends = (read_rows(spark, f"{out}/ends", ENDS_OUT, ["partition"], before=batch_id)
                .withColumnRenamed("end", "_end"))
        if blocks is None:
            # The order inside a batch is free: number by hash bucket first, so each
            # bucket is one block and no task holds a whole partition of the batch.
            blocks = {"_b": F.pmod(F.xxhash64(*order_cols), F.lit(HASH_BLOCKS))}
            order_cols = ["_b", *order_cols]
        ranked = rank_in_order(batch, ["partition"], order_cols, blocks, out="_rank", ends=ends)
        numbered = (ranked.withColumn("offset", F.col("_rank") - 1)
                    .select(*batch.columns, "offset")
                    .checkpoint(eager=True))
        write_batch(numbered, f"{out}/log", batch_id)
    write_rows(numbered.groupBy("partition").agg((F.max("offset") + 1).alias("end")), f"{out}/ends", batch_id, ["partition"])
    return numbered
