"""Streaming jobs run end to end over a folder of tables.

Each job streams its table with an explicit schema, runs until the available input is
drained (``availableNow``), and returns its final table read back from the job's
output. Output and checkpoint go to a fresh folder under the checkpoint root; running
the same ``start_*`` function again with that checkpoint resumes without recounting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom import schemas
from logloom.operators import handlers, offsets, surveys
from logloom.plans import log_queries, offset_queries, survey_queries, text_queries, user_queries
from logloom.session import new_work_dir
from logloom.sources import log
from logloom.sources.tables import read_path, read_table, stream_table
from logloom.streaming import jobs, lag, lateness, polling
from logloom.streaming.batches import pause_after_step, read_batches, run_until_done

STEP_FILES = 5

WORD_COUNT_JOB_SQL = text_queries.WORD_COUNTS_SQL

TOKEN_ECHO_SQL = f"""
SELECT topic, "partition", "offset", pos, coalesce("key", 'null') || ':' || word AS line
FROM ({text_queries.TEXT_TOKENS_SQL})
"""

STREAM_RUNNING_COUNTS_SQL = f"""
SELECT word, unnest(range(1, cnt + 1)) AS cnt FROM ({text_queries.WORD_COUNTS_SQL})
"""

STREAM_DEDUP_SQL = log_queries.DISTINCT_RECORDS_SQL

STREAM_LATEST_BY_KEY_SQL = log_queries.LATEST_BY_KEY_SQL

STREAM_ORDERED_HANDLER_SQL = """
SELECT topic, "partition", "offset",
       lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous_offset
FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_records WHERE topic = 'test')
"""

PAUSED_CONSUME_SQL = offset_queries.POOLED_CONSUME_SQL.replace(
    """'partition = ' || "partition" || ', offset = ' || "offset" || ', key = ' || coalesce("key", 'null')
         || ', value = ' || coalesce(value, 'null') AS line""", '"key", value')

STREAM_USER_UPSERT_SQL = user_queries.USERS_APPLY_UPDATES_SQL

# The keyed topic's records from the group's stored position on.
STREAM_CONSUME_SQL = offset_queries.UNREAD_KEYED_SQL

KEYED_COUNT_SQL = """
SELECT "key", count(*) AS cnt
FROM (SELECT DISTINCT "partition", "offset", "key" FROM log_records WHERE topic = 'test' AND "key" IS NOT NULL)
GROUP BY "key"
"""

STREAM_LATE_RECORDS_SQL = f"""
SELECT topic, "partition", count(DISTINCT r."offset") AS records, count(DISTINCT l."offset") AS late_records,
       coalesce(max(epoch_us(l.watermark_ts) - epoch_us(l.ts)), 0) AS max_lateness_us
FROM log_records r LEFT JOIN ({log_queries.LATE_RECORDS_SQL}) l USING (topic, "partition", "offset")
GROUP BY topic, "partition"
"""

STREAM_SURVEY_TALLY_SQL = f"""
SELECT template_id, question_id, option_value, votes FROM ({survey_queries.SURVEY_VOTES_SQL})
"""


def _log_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, base_dir, "log_records", schemas.LOG, max_files)


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming word count with a changelog of running counts; returns the final counts."""
    work = new_work_dir(spark, "word-count-job")
    run_until_done(lambda: jobs.start_word_count(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return jobs.read_word_count(spark, f"{work}/out")


def token_echo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stateless stream of 'key:word' lines, one per token."""
    work = new_work_dir(spark, "token-echo")
    run_until_done(lambda: jobs.start_token_echo(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return spark.read.parquet(f"{work}/out")


def stream_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every step (word, 1), (word, 2), ... emitted as occurrences arrive."""
    work = new_work_dir(spark, "stream-running-counts")
    run_until_done(lambda: jobs.start_running_counts(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return jobs.read_running_counts(spark, f"{work}/out")


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log read as a stream without replayed copies."""
    work = new_work_dir(spark, "stream-dedup")
    run_until_done(lambda: jobs.start_dedup(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return read_path(spark, f"{work}/out", schemas.LOG)


def paused_consume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed topic drained in steps of at most five files, exactly once.

    The job pauses after its first step (the query stops) and resumes from the checkpoint.
    """
    work = new_work_dir(spark, "paused-consume")

    def start(available_now: bool) -> StreamingQuery:
        return jobs.start_drain(_log_stream(spark, base_dir, STEP_FILES), f"{work}/out", f"{work}/cp",
                                available_now=available_now)

    pause_after_step(start(available_now=False))
    run_until_done(lambda: start(available_now=True))
    return spark.read.parquet(f"{work}/out")


def stream_latest_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted current table of the keyed topic, maintained as records stream in."""
    work = new_work_dir(spark, "stream-latest")
    run_until_done(lambda: jobs.start_latest_by_key(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return jobs.read_latest_by_key(spark, f"{work}/out")


def stream_changelog_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current word counts maintained from the encoded changelog stream."""
    work = new_work_dir(spark, "stream-changelog-fold")
    wire = stream_table(spark, base_dir, "wire_records", schemas.WIRE)
    fold, report = jobs.start_changelog_fold(wire, f"{work}/out", f"{work}/cp")
    run_until_done(lambda: fold)
    run_until_done(lambda: report)
    return jobs.read_changelog_fold(spark, f"{work}/out")


def stream_decode_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed wire records decoded as they arrive; malformed ones go to a quarantine."""
    work = new_work_dir(spark, "stream-decode")
    wire = stream_table(spark, base_dir, "wire_records", schemas.WIRE)
    run_until_done(lambda: jobs.start_decode_quarantine(wire, f"{work}/out", f"{work}/cp"))
    return jobs.read_decoded(spark, f"{work}/out")


def stream_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed records routed by key suffix and appended to a new topic as they arrive."""
    work = new_work_dir(spark, "stream-log-append")
    run_until_done(lambda: jobs.start_log_append(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return jobs.read_appended(spark, f"{work}/out")


def stream_ordered_handler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-dependent handler over each partition's records, state carried across batches."""
    work = new_work_dir(spark, "stream-ordered")
    run_until_done(lambda: jobs.start_ordered_handler(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return jobs.read_handled(spark, f"{work}/out")


def stream_user_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replica kept current from the users change stream."""
    work = new_work_dir(spark, "stream-user-upsert")
    changes = stream_table(spark, base_dir, "user_updates", schemas.USER_UPDATES)
    fold, rejected = jobs.start_user_upsert(changes, f"{work}/out", f"{work}/cp")
    run_until_done(lambda: fold)
    run_until_done(lambda: rejected)
    return jobs.read_user_upsert(spark, read_table(spark, base_dir, "db_users_bak"), f"{work}/out")


def stream_survey_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote counts kept current as responses stream in."""
    work = new_work_dir(spark, "stream-survey-tally")
    registry = read_table(spark, base_dir, "template_registry")
    files = read_table(spark, base_dir, "template_files")
    options = surveys.template_options(surveys.active_templates(registry, files), files)
    responses = stream_table(spark, base_dir, "survey_responses", schemas.SURVEY_RESPONSES)
    run_until_done(lambda: jobs.start_survey_tally(responses, options, f"{work}/out", f"{work}/cp"))
    return jobs.read_survey_tally(spark, options, f"{work}/out")


def stream_users_ingest(spark: SparkSession, base_dir: str, runs: int = 2) -> DataFrame:
    """Newly inserted users published once each over repeated polling runs."""
    work = new_work_dir(spark, "stream-users-ingest")
    start_after = read_table(spark, base_dir, "db_users_bak").agg(F.max("id")).first()[0]
    for _ in range(runs):
        polling.poll_once(lambda: read_table(spark, base_dir, "db_users"), work, start_after)
    return polling.read_published(spark, work).select("key", "value")


def stream_consume_job(spark: SparkSession, base_dir: str, group_id: str = offset_queries.DEFAULT_GROUP) -> DataFrame:
    """The keyed topic consumed continuously from the group's positions: records stored once, then committed."""
    work = new_work_dir(spark, "stream-consume")
    start = offsets.group_positions(read_table(spark, base_dir, "offset_commits"), group_id)

    def print_lines(batch: DataFrame) -> DataFrame:
        return batch.select(*log.RECORD_COLUMNS, handlers.record_line_handler(batch).alias("line"))

    keyed = log.record_columns(log.subscribe(_log_stream(spark, base_dir), [jobs.KEYED_TOPIC]))
    run_until_done(lambda: jobs.start_consumer(keyed, print_lines, f"{work}/out", f"{work}/cp", group_id, start))
    return read_batches(spark, f"{work}/out/handled", keyed.schema).drop("batch")


def keyed_count_job(spark: SparkSession, base_dir: str, selector: Column | None = None) -> DataFrame:
    """A live count of the keyed topic's records by any key derived from them, their own by default."""
    work = new_work_dir(spark, "keyed-count")
    keyed = log.subscribe(_log_stream(spark, base_dir), [jobs.KEYED_TOPIC])
    run_until_done(lambda: jobs.start_key_count(keyed, F.col("key") if selector is None else selector,
                                                f"{work}/out", f"{work}/cp"))
    return jobs.read_key_count(spark, f"{work}/out")


def stream_consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every group's lag kept current as commits and records stream in."""
    work = new_work_dir(spark, "stream-lag")
    commits = stream_table(spark, base_dir, "offset_commits", schemas.TABLES["offset_commits"])
    run_until_done(lambda: lag.start_consumer_lag(_log_stream(spark, base_dir), commits, f"{work}/out", f"{work}/cp"))
    return lag.read_consumer_lag(spark, f"{work}/out")


def stream_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partition's producer-time lateness kept current, to size watermarks from live data."""
    work = new_work_dir(spark, "stream-lateness")
    run_until_done(lambda: lateness.start_lateness(_log_stream(spark, base_dir), f"{work}/out", f"{work}/cp"))
    return lateness.read_lateness(spark, f"{work}/out")
