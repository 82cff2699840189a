"""Keyed relational tables fed by a change stream: diffs, folds, upserts and incremental copies.

A change's order is (updated_at, update_id). Replayed changes repeat the whole row, so
picking the latest change per id with ``max_by`` needs no dedup first. A stored
snapshot keeps, per id, the order of the change that produced it and a tombstone for
deleted ids, so re-applying old or replayed changes can never undo newer ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER_COLUMNS = ["id", "username", "age"]
ORDER_COLUMNS = ["updated_at", "update_id"]
SNAPSHOT_COLUMNS = [*USER_COLUMNS, "deleted", *ORDER_COLUMNS]
USERNAME_MAX = 20

# Order of a row that no change has touched: before every real change.
_NEVER = dt.datetime(1, 1, 1)
_NO_UPDATE = -(1 << 63)


def _order(updated_at: Column, update_id: Column) -> Column:
    return F.struct(F.coalesce(updated_at, F.lit(_NEVER).cast("timestamp")),
                    F.coalesce(update_id, F.lit(_NO_UPDATE).cast("long")))


def snapshot_diff(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Ids that differ: 'insert' (source only), 'delete' (replica only) or 'update'.

    Text compares exactly and null equals null.
    """
    s = source.select("id", F.col("username").alias("source_username"), F.col("age").alias("source_age"),
                      F.lit(True).alias("_in_s"))
    r = replica.select("id", F.col("username").alias("replica_username"), F.col("age").alias("replica_age"),
                       F.lit(True).alias("_in_r"))
    j = s.join(r, "id", "full_outer")
    change = (F.when(F.col("_in_r").isNull(), F.lit("insert"))
              .when(F.col("_in_s").isNull(), F.lit("delete"))
              .when(~(F.col("source_username").eqNullSafe(F.col("replica_username"))
                      & F.col("source_age").eqNullSafe(F.col("replica_age"))), F.lit("update")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("id", "change", "source_username", "source_age", "replica_username", "replica_age"))


def valid_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a change feed into applicable changes and rejected ones (username too long).

    A deletion stores no name, so it applies whatever name it carries.
    """
    too_long = F.coalesce((F.char_length("username") > USERNAME_MAX)
                          & ~F.coalesce(F.col("deleted"), F.lit(False)), F.lit(False))
    rejected = changes.where(too_long).withColumn("reason", F.lit(f"username over {USERNAME_MAX} characters"))
    return changes.where(~too_long), rejected


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change per id with its order; a null ``deleted`` counts as false."""
    latest = F.max_by(F.struct("username", "age", "deleted", *ORDER_COLUMNS),
                      _order(F.col("updated_at"), F.col("update_id")))
    return (changes.groupBy("id").agg(latest.alias("_c"))
            .select("id", "_c.username", "_c.age",
                    F.coalesce(F.col("_c.deleted"), F.lit(False)).alias("deleted"),
                    "_c.updated_at", "_c.update_id"))


def current_from_changes(changes: DataFrame) -> DataFrame:
    """Current row of every id the feed mentions, unless its latest change deletes it."""
    return (latest_changes(changes).where(~F.col("deleted"))
            .select("id", "username", "age", "updated_at"))


def as_snapshot(table: DataFrame) -> DataFrame:
    """A plain users table as a snapshot whose rows no change has touched yet."""
    cols = set(table.columns)
    return table.select(
        *USER_COLUMNS,
        (F.col("deleted") if "deleted" in cols else F.lit(False)).alias("deleted"),
        (F.col("updated_at") if "updated_at" in cols else F.lit(None).cast("timestamp")).alias("updated_at"),
        (F.col("update_id") if "update_id" in cols else F.lit(None).cast("long")).alias("update_id"))


def upsert(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a snapshot: per id the row with the largest change order wins.

    Applying the same changes again, or in any order or batching, gives the same
    snapshot. Deleted ids stay as tombstones so older changes cannot bring them back.
    """
    incoming = latest_changes(changes).select(*SNAPSHOT_COLUMNS)
    both = as_snapshot(snapshot).unionByName(incoming)
    winner = F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), _order(F.col("updated_at"), F.col("update_id")))
    return both.groupBy("id").agg(winner.alias("_w")).select("id", *[F.col(f"_w.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])


def current_rows(snapshot: DataFrame) -> DataFrame:
    """The live rows of a snapshot (tombstones removed)."""
    return snapshot.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(*USER_COLUMNS)


def rows_after(source: DataFrame, after_id: int | None) -> DataFrame:
    """Source rows above a last-seen id (all rows when there is none); a literal bound reaches the scan."""
    return source if after_id is None else source.where(F.col("id") > F.lit(int(after_id)))


def as_records(users: DataFrame) -> DataFrame:
    """Users rows as keyed records: key = id as text, value = JSON object without null members."""
    return users.select(F.col("id").cast("string").alias("key"),
                        F.to_json(F.struct(*USER_COLUMNS)).alias("value"))


def history(changes: DataFrame) -> DataFrame:
    """Every state of every user with the time it held; ``valid_to`` is null while it still does.

    Of changes at the same instant the last one counts. A change that repeats the state before it
    starts no new period.
    """
    latest = F.max_by(F.struct("username", "age", F.coalesce("deleted", F.lit(False)).alias("deleted")), "update_id")
    instants = changes.groupBy("id", "updated_at").agg(latest.alias("_s"))
    state = F.when(~F.col("_s.deleted"), F.struct("_s.username", "_s.age"))  # null while the user is absent
    order = Window.partitionBy("id").orderBy("updated_at")
    return (instants.select("id", "updated_at", state.alias("state")).withColumn("before", F.lag("state").over(order))
            .where(~F.col("state").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("updated_at").over(order)).where("state is not null")
            .select("id", "state.username", "state.age", F.col("updated_at").alias("valid_from"), "valid_to"))


def change_records(changes: DataFrame) -> DataFrame:
    """Changes as keyed records, once each: a deletion has no value, so that readers drop the key."""
    value = F.when(~F.coalesce(F.col("deleted"), F.lit(False)), F.to_json(F.struct(*USER_COLUMNS)))
    return changes.dropDuplicates().select(*ORDER_COLUMNS, F.col("id").cast("string").alias("key"), value.alias("value"))


def valid_rows(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    too_long = F.coalesce(F.char_length("username") > USERNAME_MAX, F.lit(False))
    return (users.where(~too_long),
            users.where(too_long).withColumn("reason", F.lit(f"username over {USERNAME_MAX} characters")))
