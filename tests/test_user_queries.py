"""Users jobs against their SQL statements, plus replay and idempotence laws."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same, rows_of, sql_rows
from logloom.operators import users
from logloom.plans import user_queries as uq
from logloom.session import new_work_dir
from logloom.sources.tables import read_table

CASES = [
    ("users_snapshot_diff", uq.USERS_SNAPSHOT_DIFF_SQL),
    ("users_current_from_updates", uq.USERS_CURRENT_SQL),
    ("users_apply_updates", uq.USERS_APPLY_UPDATES_SQL),
    ("users_copy_job", uq.USERS_COPY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_user_jobs_match_sql(spark, request, name, sql, where):
    base = request.getfixturevalue(where)
    assert_same(getattr(uq, name)(spark, base), base, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_ingest_records_match_as_json(spark, request, where):
    base = request.getfixturevalue(where)
    got = {r.key: json.loads(r.value) for r in uq.users_ingest_records(spark, base).collect()}
    want = {k: {m: x for m, x in json.loads(v).items() if x is not None} for k, v in sql_rows(base, uq.USERS_INGEST_SQL)}
    assert got == want


def test_upsert_replay_and_order_independence(spark, odd):
    bak = read_table(spark, odd, "db_users_bak")
    changes = read_table(spark, odd, "user_updates")
    once = users.upsert(bak, changes)
    twice = users.upsert(once, changes)
    assert rows_of(users.current_rows(once)) == rows_of(users.current_rows(twice))
    late, early = changes.randomSplit([0.5, 0.5], seed=7)
    stepwise = users.upsert(users.upsert(bak, late), early)
    assert rows_of(users.current_rows(stepwise)) == rows_of(users.current_rows(once))


def test_copy_again_changes_nothing(spark, odd):
    first = uq.users_copy_job(spark, odd)
    work = new_work_dir(spark, "copy-again")
    second = uq.copy_increment(read_table(spark, odd, "db_users"), f"{work}/replica", first, work)
    assert rows_of(first) == rows_of(second)
    assert spark.read.parquet(f"{work}/records").count() == 0
