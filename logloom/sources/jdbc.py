"""Reading a relational table incrementally over JDBC.

The rows above a last-seen id are read in parallel: the id range is split into
``num_partitions`` stripes, each read by one task with its own range predicate, and
the lower bound is part of the query so the database filters before sending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, id_col: str, after_id: int | None, upper_id: int,
                 num_partitions: int = 8, fetch_size: int = 10_000,
                 properties: dict[str, str] | None = None, lower_id: int = 1) -> dict[str, str]:
    """Options for a range-partitioned ``jdbc`` read of ``table`` rows with ``id_col > after_id``.

    Without ``after_id`` the whole table is read, in stripes from ``lower_id`` (its smallest
    id) to ``upper_id``; ids outside these bounds are read too, with the outer stripes.
    """
    lower = int(lower_id) - 1 if after_id is None else int(after_id)
    condition = "" if after_id is None else f" WHERE {id_col} > {lower}"
    query = f"(SELECT * FROM {table}{condition}) AS increment"
    opts = {
        "url": url,
        "dbtable": query,
        "partitionColumn": id_col,
        "lowerBound": str(lower + 1),
        "upperBound": str(max(int(upper_id), lower + 1) + 1),
        "numPartitions": str(int(num_partitions)),
        "fetchsize": str(int(fetch_size)),
    }
    opts.update(properties or {})
    return opts


def read_increment(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Rows of the table above the last-seen id (see ``jdbc_options``)."""
    return spark.read.format("jdbc").options(**options).load()
