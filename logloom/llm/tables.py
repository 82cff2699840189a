"""Reading tables and writing intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.session import new_work_dir

#: Rows of a few numbers each that may be sent whole to every executor, about 100 MB in memory.
SMALL_ROWS = 4_000_000


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(numbers: DataFrame) -> DataFrame:
    """``numbers``, to be joined by copying it to every executor if it has at most ``SMALL_ROWS`` rows.

    The other side, such as whole texts, then stays where it is. The rows must be a few numbers
    each, and cheap to count (read from :func:`stored`). A larger table is left to the planner,
    which moves both sides.
    """
    return F.broadcast(numbers) if numbers.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else numbers
