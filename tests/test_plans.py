"""Physical plans: predicates reach the scan, folders are pruned, only needed columns
are read, small sides are broadcast, and JVM-only jobs run no Python."""

from __future__ import annotations

import tempfile

from logloom import schemas
from logloom.plans import log_queries, text_queries
from logloom.sinks.log import write_log
from logloom.sources import log as logsrc
from logloom.sources.tables import read_path, read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_seek_pushes_predicates_to_the_scan(spark, sf001, capsys):
    plan = _plan(log_queries.log_replay_from(spark, sf001), capsys)
    assert "EqualTo(topic,test)" in plan and "EqualTo(partition,1)" in plan
    assert "GreaterThanOrEqual(offset,100)" in plan


def test_assign_prunes_partition_folders(spark, sf001, capsys):
    target = tempfile.mkdtemp(prefix="plan-log-") + "/log"
    write_log(logsrc.dedupe_records(read_table(spark, sf001, "log_records")), target)
    chosen = logsrc.assign(read_path(spark, target, schemas.LOG), "test", [0, 2])
    plan = _plan(chosen, capsys)
    pruned = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "topic" in pruned and "partition" in pruned
    assert chosen.count() == read_table(spark, sf001, "log_records").where("topic = 'test' AND partition = 0").distinct().count()


def test_word_count_reads_only_needed_columns_and_runs_no_python(spark, sf001, capsys):
    plan = _plan(text_queries.word_count(spark, sf001), capsys)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan
    assert "HashAggregate" in plan
    for python_node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_running_counts_move_occurrences_once(spark, sf001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(text_queries.running_counts(spark, sf001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(") and "word" in line]
    # counts by block, the same by word, and the occurrences
    assert len(moves) == 3 and "Join" not in plan
