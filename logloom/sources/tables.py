"""Read the Parquet tables logloom works on, always with an explicit schema.

A table lives at ``<base_dir>/<name>.parquet``, which may be a single file or a
folder of files (tables logloom writes are folders).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logloom import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_path(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Structured Streaming read of a Parquet file or folder.

    The file source only watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_path(spark, table_path(base_dir, name), schema or schemas.TABLES[name],
                       max_files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isdir(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
