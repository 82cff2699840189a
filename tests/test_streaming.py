"""Streaming jobs: the final table must equal the batch answer however the input is cut
into micro-batches and across a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from logloom import schemas
from logloom.operators import surveys
from logloom.plans import log_queries, stream_queries as sq, text_queries, user_queries
from logloom.sources.tables import read_table, stream_path
from logloom.streaming import jobs, polling
from logloom.streaming.batches import run_until_done


def _split(src: str, order: list[str], n: int, reverse: bool = False) -> list:
    """The table's rows sorted by ``order`` and cut into ``n`` pyarrow tables."""
    t = pq.read_table(src).sort_by([(c, "descending" if reverse else "ascending") for c in order])
    step = -(-t.num_rows // n)
    return [t.slice(i * step, step) for i in range(n)]


class Staged:
    """A source folder filled in two phases, a checkpoint and an output folder."""

    def __init__(self, chunks):
        self.root = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR"))
        self.src, self.out, self.cp = (f"{self.root}/{d}" for d in ("src", "out", "cp"))
        os.makedirs(self.src)
        self.chunks = chunks

    def add(self, lo: int, hi: int) -> None:
        for i in range(lo, hi):
            path = f"{self.src}/part-{i:04d}.parquet"
            pq.write_table(self.chunks[i], path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _two_phase(spark, chunks, schema, start):
    """Run ``start(stream, out, cp)`` on the first half of the files, stop, add the rest, resume."""
    st = Staged(chunks)
    half = len(chunks) // 2
    st.add(0, half)
    run_until_done(lambda: start(stream_path(spark, st.src, schema, 1), st.out, st.cp))
    st.add(half, len(chunks))
    run_until_done(lambda: start(stream_path(spark, st.src, schema, 1), st.out, st.cp))
    return st


def _log_chunks(odd, n=4, reverse=False):
    return _split(f"{odd}/log_records.parquet", ["topic", "partition", "offset"], n, reverse)


def test_word_count_job_restart(spark, odd):
    st = _two_phase(spark, _log_chunks(odd), schemas.LOG, jobs.start_word_count)
    assert rows_of(jobs.read_word_count(spark, st.out)) == rows_of(text_queries.word_count(spark, odd))
    wire = spark.read.parquet(f"{st.out}/log").drop("batch")
    assert dict(wire.dtypes)["key"] == dict(wire.dtypes)["value"] == "binary"
    spans = wire.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                          F.count("*").alias("n"))
    assert spans.where("lo != 0 OR hi != n - 1").count() == 0
    from pyspark.sql import Window
    from logloom.functions import codecs
    counts = wire.select(F.col("key"), "partition", "offset", codecs.decode_long(F.col("value")).alias("c"))
    prev = counts.withColumn("p", F.lag("c").over(Window.partitionBy("key").orderBy("partition", "offset")))
    assert prev.where("p >= c").count() == 0


def test_running_counts_restart(spark, odd):
    st = _two_phase(spark, _log_chunks(odd), schemas.LOG, jobs.start_running_counts)
    assert_same(jobs.read_running_counts(spark, st.out), odd, sq.STREAM_RUNNING_COUNTS_SQL)


def test_new_counts_of_a_frequent_word_are_one_range(spark):
    words = spark.createDataFrame([("a",)] * 3 + [("b",)], "word string")
    totals = spark.createDataFrame([("a", 10**12), ("c", 1)], "word string, cnt long")
    assert {tuple(r) for r in jobs.next_counts(words, totals).collect()} == {("a", 10**12 + 1, 10**12 + 3), ("b", 1, 1)}


def test_running_counts_in_small_pieces(spark, odd, monkeypatch):
    monkeypatch.setattr(jobs, "RANGE_PIECE", 3)
    st = _two_phase(spark, _log_chunks(odd), schemas.LOG, jobs.start_running_counts)
    assert_same(jobs.read_running_counts(spark, st.out), odd, sq.STREAM_RUNNING_COUNTS_SQL)


def test_token_echo_restart(spark, odd):
    st = _two_phase(spark, _log_chunks(odd), schemas.LOG, jobs.start_token_echo)
    assert_same(spark.read.parquet(st.out), odd, sq.TOKEN_ECHO_SQL)


def test_dedup_across_batches(spark, odd):
    st = _two_phase(spark, _log_chunks(odd, 5), schemas.LOG, jobs.start_dedup)
    assert_same(spark.read.schema(schemas.LOG).parquet(st.out), odd, sq.STREAM_DEDUP_SQL)


def test_latest_by_key_late_arrivals(spark, odd):
    st = _two_phase(spark, _log_chunks(odd, 4, reverse=True), schemas.LOG, jobs.start_latest_by_key)
    assert_same(jobs.read_latest_by_key(spark, st.out), odd, sq.STREAM_LATEST_BY_KEY_SQL)


def test_changelog_fold_restart(spark, odd):
    chunks = _split(f"{odd}/wire_records.parquet", ["ts"], 4, reverse=True)

    def start(stream, out, cp):
        fold, report = jobs.start_changelog_fold(stream, out, cp)
        report.awaitTermination()
        return fold

    st = _two_phase(spark, chunks, schemas.WIRE, start)
    assert rows_of(jobs.read_changelog_fold(spark, st.out)) == rows_of(log_queries.counts_from_changelog(spark, odd))
    assert spark.read.parquet(f"{st.out}/skipped").count() > 0


def test_decode_quarantine_restart(spark, odd):
    chunks = _split(f"{odd}/wire_records.parquet", ["topic", "partition", "offset"], 3)
    st = _two_phase(spark, chunks, schemas.WIRE, jobs.start_decode_quarantine)
    decoded = log_queries.decode_wire_records(spark, odd)
    good = decoded.where(~F.col("malformed")).drop("malformed")
    assert rows_of(jobs.read_decoded(spark, st.out)) == rows_of(good)
    quarantined = spark.read.parquet(f"{st.out}/quarantine")
    assert quarantined.count() == decoded.where("malformed").count()


def test_log_append_offsets(spark, odd):
    st = _two_phase(spark, _log_chunks(odd), schemas.LOG, jobs.start_log_append)
    out = jobs.read_appended(spark, st.out)
    routed = log_queries.route_by_key_suffix(spark, odd).where(~F.col("error"))
    assert out.count() == routed.count()
    spans = out.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                         F.count("*").alias("n"), F.countDistinct("offset").alias("d"))
    assert spans.where("lo != 0 OR hi != n - 1 OR d != n").count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("partition", "source_partition").orderBy("source_offset")
    assert out.withColumn("p", F.lag("offset").over(w)).where("p >= offset").count() == 0


@pytest.mark.parametrize("reverse", [False, True])
def test_ordered_handler_restart_in_any_file_order(spark, odd, reverse):
    chunks = _split(f"{odd}/log_records.parquet", ["partition", "offset"], 4, reverse=reverse)
    st = _two_phase(spark, chunks, schemas.LOG, jobs.start_ordered_handler)
    assert_same(jobs.read_handled(spark, st.out), odd, sq.STREAM_ORDERED_HANDLER_SQL)
    positions = spark.read.parquet(f"{st.out}/positions").groupBy("partition").agg(F.max("next_offset"))
    assert positions.count() == 2


def test_user_upsert_any_batching(spark, odd):
    chunks = _split(f"{odd}/user_updates.parquet", ["update_id"], 4, reverse=True)

    def start(stream, out, cp):
        fold, rejected = jobs.start_user_upsert(stream, out, cp)
        rejected.awaitTermination()
        return fold

    st = _two_phase(spark, chunks, schemas.USER_UPDATES, start)
    bak = read_table(spark, odd, "db_users_bak")
    assert_same(jobs.read_user_upsert(spark, bak, st.out), odd, user_queries.USERS_APPLY_UPDATES_SQL)


def test_survey_tally_resubmissions_across_batches(spark, odd):
    chunks = _split(f"{odd}/survey_responses.parquet", ["submitted_at"], 4)
    registry = read_table(spark, odd, "template_registry")
    files = read_table(spark, odd, "template_files")
    options = surveys.template_options(surveys.active_templates(registry, files), files)
    st = _two_phase(spark, chunks, schemas.SURVEY_RESPONSES,
                    lambda s, o, c: jobs.start_survey_tally(s, options, o, c))
    assert_same(jobs.read_survey_tally(spark, options, st.out), odd, sq.STREAM_SURVEY_TALLY_SQL)


def test_paused_consume_steps(spark, odd):
    chunks = _log_chunks(odd, 6)
    st = Staged(chunks)
    st.add(0, 3)
    q = jobs.start_drain(stream_path(spark, st.src, schemas.LOG, 1), st.out, st.cp)
    run_until_done(lambda: q)
    biggest = max(c.num_rows for c in chunks)
    assert all(p["numInputRows"] <= biggest for p in q.recentProgress)
    st.add(3, 6)
    run_until_done(lambda: jobs.start_drain(stream_path(spark, st.src, schemas.LOG, 2), st.out, st.cp))
    assert_same(spark.read.parquet(st.out), odd, sq.PAUSED_CONSUME_SQL)


def test_users_ingest_runs_publish_once(spark, odd):
    bak = read_table(spark, odd, "db_users_bak")
    start_after = bak.agg(F.max("id")).first()[0]
    users_all = read_table(spark, odd, "db_users")
    cut = users_all.agg(F.percentile_approx("id", 0.95)).first()[0]
    out = tempfile.mkdtemp(prefix="ingest-", dir=os.environ.get("TMPDIR")) + "/out"
    polling.poll_once(lambda: users_all.where(F.col("id") <= cut), out, start_after)
    polling.poll_once(lambda: users_all, out, start_after)
    assert polling.poll_once(lambda: users_all, out, start_after) == 0
    topic = polling.read_published(spark, out)
    got = topic.select("key", "value")
    assert got.count() == got.select("key").distinct().count()
    assert rows_of(got) == rows_of(user_queries.users_ingest_records(spark, odd))
    spans = topic.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                           F.count("*").alias("n"))
    assert spans.where("lo != 0 OR hi != n - 1").count() == 0


def test_append_recovers_missing_ends(spark):
    from logloom.streaming.batches import append_with_offsets, read_batches
    from logloom.streaming.polling import RECORDS
    out = tempfile.mkdtemp(prefix="append-", dir=os.environ.get("TMPDIR")) + "/t"
    rows = spark.createDataFrame([("t", i % 2, f"k{i}", "v") for i in range(6)],
                                 "topic string, partition int, key string, value string")
    first = append_with_offsets(rows, out, 0, ["key"])
    # a failure after the records but before the ends: the ends of batch 0 are missing
    import shutil
    shutil.rmtree(f"{out}/ends/batch=000000000000")
    again = append_with_offsets(None, out, 0, ["key"], schema=RECORDS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    nxt = append_with_offsets(rows, out, 1, ["key"])
    assert sorted(r.offset for r in nxt.where("partition = 0").collect()) == [3, 4, 5]
    assert read_batches(spark, f"{out}/log", RECORDS).count() == 12
