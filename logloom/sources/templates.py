"""Reading questionnaire template documents.

A template file is one JSON array of questions, each with its options. Each file is
read whole and parsed with an explicit schema, so question and option order stay as
written; the result has the ``template_files`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom import schemas


def read_template_documents(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """One row per template file under ``path``: (template_file_path, questions).

    ``template_file_path`` is the file's path relative to ``base`` when given (as the
    registry names it), else the full path.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("full_path"), "value")
    rel = F.col("full_path")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        rel = F.when(F.col("full_path").contains(prefix),
                     F.substring_index(F.col("full_path"), prefix, -1)).otherwise(F.col("full_path"))
    return raw.select(rel.alias("template_file_path"),
                      F.from_json("value", T.ArrayType(schemas.QUESTION)).alias("questions"))
