"""Session helpers: the checkpoint folder comes from the session's setting, work folders
are fresh per run, and shipping the package to workers happens once."""

from __future__ import annotations

from logloom import session


def test_work_dirs_live_under_the_configured_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir()


def test_ship_package_is_idempotent(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED
