"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import tempfile

from logloom.__main__ import main


def test_runs_a_job_to_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    assert main(["topic_listing_job", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
