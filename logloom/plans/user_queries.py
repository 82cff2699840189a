"""Jobs on the users table, its replica and its change feed.

``db_users`` is the source table, ``db_users_bak`` its replica, and ``user_updates``
a change feed with full row images. Jobs that write put their output in a fresh
folder under the checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions.routing import hash_partition
from logloom.operators import users
from logloom.operators.numbering import rank_in_order, with_range_blocks
from logloom.session import new_work_dir, stored
from logloom.sinks.log import write_log
from logloom.sources.tables import read_path, read_table

USERS_TOPIC = "users"

USERS_SNAPSHOT_DIFF_SQL = """
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete' ELSE 'update' END AS change,
       s.username AS source_username, s.age AS source_age, r.username AS replica_username, r.age AS replica_age
FROM db_users s FULL OUTER JOIN db_users_bak r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL OR s.username IS DISTINCT FROM r.username OR s.age IS DISTINCT FROM r.age
"""

# Latest change per id by (updated_at, update_id).
LATEST_USER_CHANGES_SQL = """
SELECT id, username, age, coalesce(deleted, false) AS deleted, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM user_updates) WHERE rn = 1
"""

USERS_CURRENT_SQL = f"""
SELECT id, username, age, updated_at FROM ({LATEST_USER_CHANGES_SQL}) WHERE NOT deleted
"""

USERS_HISTORY_SQL = """
WITH i AS (SELECT * FROM (SELECT DISTINCT * FROM user_updates)
           QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1),
s AS (SELECT id, updated_at, CASE WHEN NOT coalesce(deleted, false) THEN {'username': username, 'age': age} END AS state FROM i),
c AS (SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)),
v AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM c)
SELECT id, state.username, state.age, updated_at AS valid_from, valid_to FROM v WHERE state IS NOT NULL
"""

USERS_APPLY_UPDATES_SQL = f"""
WITH c AS ({LATEST_USER_CHANGES_SQL})
SELECT id, username, age FROM c WHERE NOT deleted
UNION ALL
SELECT b.id, b.username, b.age FROM db_users_bak b WHERE b.id NOT IN (SELECT id FROM c)
"""

USERS_INGEST_SQL = """
SELECT CAST(id AS VARCHAR) AS "key",
       json_object('id', id, 'username', username, 'age', age) AS value
FROM db_users WHERE id > coalesce((SELECT max(id) FROM db_users_bak), -9223372036854775808)
"""

USERS_COPY_SQL = """
SELECT id, username, age FROM db_users_bak
UNION ALL
SELECT id, username, age FROM db_users
WHERE id > coalesce((SELECT max(id) FROM db_users_bak), -9223372036854775808)
"""


def _max_id(table: DataFrame) -> int | None:
    """Largest id of a table (one value brought to the driver to bound the next scan)."""
    return table.agg(F.max("id")).first()[0]


def users_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, deleted and changed rows between the users table and its replica."""
    return users.snapshot_diff(read_table(spark, base_dir, "db_users"), read_table(spark, base_dir, "db_users_bak"))


def users_current_from_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row of every user the change feed mentions."""
    return users.current_from_changes(read_table(spark, base_dir, "user_updates"))


def apply_updates(replica: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Upsert changes into a replica snapshot and write it to ``target`` with change order kept.

    Changes whose username is too long for the table are rejected to ``target``'s
    ``_rejected`` sibling folder instead of applied. Returns the stored snapshot.
    """
    spark = replica.sparkSession
    accepted, rejected = users.valid_changes(changes)
    rejected.write.parquet(f"{target}_rejected")
    users.upsert(replica, accepted).write.parquet(target)
    return spark.read.parquet(target)


def users_apply_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica after upserting the whole change feed; replays change nothing."""
    target = new_work_dir(spark, "users-replica")
    snapshot = apply_updates(read_table(spark, base_dir, "db_users_bak"),
                             read_table(spark, base_dir, "user_updates"), target)
    return users.current_rows(snapshot)


def users_ingest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users rows above the replica's largest id as keyed JSON records."""
    after = _max_id(read_table(spark, base_dir, "db_users_bak"))
    return users.as_records(users.rows_after(read_table(spark, base_dir, "db_users"), after))


def copy_increment(source: DataFrame, replica_path: str, replica: DataFrame, work: str) -> DataFrame:
    """Copy source rows above the replica's largest id into a new replica version.

    New rows are also published as keyed JSON records; rows with usernames too long
    for the table are rejected. Returns the new replica version, read back.
    """
    spark = source.sparkSession
    after = _max_id(replica)
    fresh, rejected = users.valid_rows(users.rows_after(source, after))
    fresh = fresh.checkpoint(eager=True)
    rejected.write.parquet(f"{work}/rejected")
    users.as_records(fresh).write.parquet(f"{work}/records")
    replica.select(*users.USER_COLUMNS).unionByName(fresh.select(*users.USER_COLUMNS)).write.parquet(replica_path)
    return read_path(spark, replica_path, schemas.USERS)


def users_copy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incrementally copy new users rows into the replica; a second run adds nothing."""
    work = new_work_dir(spark, "users-copy")
    return copy_increment(read_table(spark, base_dir, "db_users"), f"{work}/replica",
                          read_table(spark, base_dir, "db_users_bak"), work)


def users_publish_changes_job(spark: SparkSession, base_dir: str, partitions: int = 2) -> DataFrame:
    """Every change of the users table as a record of a keyed topic, so that readers can rebuild the table.

    A user's changes share a partition, in the order they were made; deletions have a null value.
    """
    records = users.change_records(read_table(spark, base_dir, "user_updates"))
    routed = stored(records.withColumn("partition", hash_partition(F.col("key"), partitions)), "changes")
    blocks = with_range_blocks(routed, users.ORDER_COLUMNS)
    ranked = rank_in_order(blocks, ["partition"], users.ORDER_COLUMNS, {"_b": F.col("_block")})
    topic = ranked.select(F.lit("users").alias("topic"), "partition", (F.col("rank") - 1).alias("offset"),
                          "update_id", "key", "value")
    target = new_work_dir(spark, "users-topic")
    write_log(topic, target)
    return read_path(spark, target, topic.schema).select("update_id", "partition", "offset", "key", "value")


def users_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every user and the time it held, from the change feed."""
    return users.history(read_table(spark, base_dir, "user_updates"))
