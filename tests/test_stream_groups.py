"""Streams of consumer groups: positions, lag, lateness and key counts, whatever arrives first."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from logloom import schemas
from logloom.plans import stream_queries as sq, user_queries
from logloom.sources.tables import read_table, stream_path
from logloom.streaming import batches, copies, jobs, lag, lateness
from logloom.streaming.batches import read_batches, read_rows, run_until_done, write_rows
from test_streaming import Staged, _log_chunks, _two_phase


@pytest.mark.parametrize("reverse", [False, True])
def test_lateness_in_any_file_order(spark, odd, monkeypatch, reverse):
    monkeypatch.setattr(lateness, "BLOCK", 64)  # many blocks
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    st = _two_phase(spark, _log_chunks(odd, 4, reverse), schemas.LOG, lateness.start_lateness)
    assert_same(lateness.read_lateness(spark, st.out), odd, sq.STREAM_LATE_RECORDS_SQL)


def test_figures_of_one_block():
    # times in offset order: the third is 4 behind, the fourth equals the largest, the last is 5 behind
    assert lateness.block_figures(np.array([3, 9, 5, 9, 4])) == {
        "records": 5, "late": 2, "lateness": 5, "first": 3, "least": 3, "most": 9, "in_order": [3, 9, 9]}
    assert lateness.block_figures(np.array([7]))["late"] == 0


def test_a_failed_batch_commits_nothing_and_is_handled_again(spark, odd):
    failures = [True]

    def handler(batch):
        # made up: the sink fails once, in the middle of the stream
        fail = F.raise_error(F.lit("sink is down")).cast("long") if len(failures) and batch.count() and ready else F.col("offset")
        return batch.select("topic", "partition", fail.alias("offset"))

    def start():
        return jobs.start_consumer(stream_path(spark, st.src, schemas.LOG, 1), handler, st.out, st.cp, "g")

    st, ready = Staged(_log_chunks(odd, 2)), False
    st.add(0, 1)
    run_until_done(start)
    before = rows_of(jobs.read_positions(spark, st.out))
    st.add(1, 2)
    ready = True
    with pytest.raises(Exception, match="sink is down"):
        run_until_done(start)
    assert rows_of(jobs.read_positions(spark, st.out)) == before
    failures.clear()
    run_until_done(start)
    log = read_table(spark, odd, "log_records").select("topic", "partition", "offset").distinct()
    assert rows_of(read_batches(spark, f"{st.out}/handled", log.schema).drop("batch")) == rows_of(log)


def test_key_count_with_a_selector(spark, odd):
    first = F.substring("value", 1, 1)
    st = _two_phase(spark, _log_chunks(odd, 4, reverse=True), schemas.LOG,
                    lambda s, o, c: jobs.start_key_count(s, first, o, c))
    log = read_table(spark, odd, "log_records").dropDuplicates(["topic", "partition", "offset"])
    want = log.groupBy(first.alias("key")).count().where("key is not null")
    assert rows_of(jobs.read_key_count(spark, st.out)) == rows_of(want)
    emitted = read_batches(spark, st.out, jobs.KEY_COUNT_OUT)
    assert emitted.count() == emitted.select("key", "cnt").distinct().count()  # a count is written when it changes


def test_first_copies_are_marked_in_a_bitmap():
    seen = np.zeros(copies.BLOCK, np.uint8)
    base = 5 * copies.BLOCK
    assert copies.unseen(np.array([3, 1, 3, 0]) + base, seen).tolist() == [0, 1, 3]
    assert copies.unseen(np.array([1, 2, 2, copies.BLOCK - 1]) + base, seen).tolist() == [1, 3]
    assert seen.sum() == 5


def test_snapshots_bound_what_a_reader_opens(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/table"
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 3)
    for b in range(11):
        write_rows(spark.createDataFrame([(b % 7, b), (100, b)], "id long, v long"), root, b, ["id"])
    schema = spark.createDataFrame([], "id long, v long").schema
    table = read_rows(spark, root, schema, ["id"])
    assert {r.id: r.v for r in table.collect()} == {b % 7: b for b in range(11)} | {100: 10}
    assert {r.id: r.v for r in read_rows(spark, root, schema, ["id"], before=3).collect()} == {0: 0, 1: 1, 2: 2, 100: 2}
    assert len({os.path.dirname(f) for f in table.inputFiles()}) <= batches.SNAPSHOT_EVERY + 1
    write_rows(spark.createDataFrame([(100, -1)], "id long, v long"), root, 10, ["id"])  # a replay
    assert read_rows(spark, root, schema, ["id"]).where("id = 100").first().v == 10


def test_published_changes_rebuild_the_table(spark, odd):
    topic = user_queries.users_publish_changes_job(spark, odd).collect()
    changes = {r["update_id"]: r for r in pq.read_table(f"{odd}/user_updates.parquet").to_pylist()}
    assert {r.update_id for r in topic} == set(changes) and len(topic) == len(changes)
    for p in (0, 1):
        assert sorted(r.offset for r in topic if r.partition == p) == list(range(sum(r.partition == p for r in topic)))
    users: dict = {}
    for r in sorted(topic, key=lambda r: r.offset):
        change = changes[r.update_id]
        assert r.key == str(change["id"]) and (r.value is None) == bool(change["deleted"])
        seen = users.setdefault(r.key, (r.partition, None, None))
        order = (change["updated_at"], change["update_id"])
        assert seen[0] == r.partition and (seen[1] is None or seen[1] < order)
        users[r.key] = (r.partition, order, r.value)
    rebuilt = spark.createDataFrame([(v[2],) for v in users.values() if v[2]], "value string") \
        .select(F.from_json("value", "id long, username string, age int").alias("u")).select("u.*")
    assert rows_of(rebuilt) == rows_of(user_queries.users_current_from_updates(spark, odd).drop("updated_at"))
