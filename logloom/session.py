"""Spark session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every logloom session wants: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC timestamps, Arrow transfer
# for the few pandas-backed operators, and RocksDB for large streaming state.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). On a
    cluster it must be set to storage every executor can reach. Only a local-mode
    session without the setting gets a fresh temporary folder, which is then also
    registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a work folder and read back, so that later steps don't repeat its work."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``logloom`` importable in Python workers, once per context.

    Operators that run pandas code on executors call this. When the package is not
    already on the workers' ``PYTHONPATH`` (as ``--py-files`` or an installed package
    would put it), it is zipped on the driver and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    # Workers inherit the environment the JVM started with (plus executor settings),
    # not the driver process's current one, so look there.
    worker_path = [sc._jvm.System.getenv("PYTHONPATH") or "", sc.environment.get("PYTHONPATH", ""),
                   sc.getConf().get("spark.executorEnv.PYTHONPATH", "")]
    on_path = any(parent in p.split(os.pathsep) for p in worker_path if p)
    if not on_path and "site-packages" not in pkg_dir:
        target = os.path.join(tempfile.mkdtemp(prefix="logloom-pkg-"), "logloom.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
