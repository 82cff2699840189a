"""Running record handlers: in parallel in no order, or per log partition in offset order.

A handler is either a function from columns to a column (runs inside the JVM with
whole-stage code generation) or a pandas function (runs in Python workers over Arrow
batches). Spark may retry a task, so handlers with side effects must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions import formatting
from logloom.session import ship_package


def record_line_handler(records: DataFrame) -> Column:
    """The default handler: 'partition = P, offset = O, key = K, value = V'."""
    return formatting.record_line(F.col("partition"), F.col("offset"), F.col("key"), F.col("value"))


def process_records(records: DataFrame,
                    handler: Callable[[DataFrame], Column] | Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str | None = None, out: str = "line") -> DataFrame:
    """Apply ``handler`` to every record, in parallel and in no particular order.

    With ``schema`` the handler is a pandas function mapping a batch of records to a
    batch of results; without it, the handler returns a column named ``out``.
    """
    if schema is None:
        return records.select("topic", "partition", "offset", handler(records).alias(out))
    ship_package(records.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield handler(pdf)

    return records.mapInPandas(run, schema)


def process_partitions(records: DataFrame,
                       handler: Callable[[pd.DataFrame, dict], pd.DataFrame],
                       schema: T.StructType | str) -> DataFrame:
    """Apply an order-dependent handler to each log partition's records in offset order.

    Rows are clustered by (topic, partition) and sorted by offset inside each task, then
    streamed through the handler batch by batch; ``state`` (a dict per log partition)
    carries over batch boundaries, so a partition never has to fit in memory at once.
    Parallelism is bounded by the number of log partitions, which is inherent to
    ordered processing.
    """
    ship_package(records.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, dict] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(["topic", "partition"], sort=False):
                state = states.setdefault(key, {})
                out = handler(part.reset_index(drop=True), state)
                if out is not None and len(out):
                    yield out

    return (records.repartition("topic", "partition")
            .sortWithinPartitions("topic", "partition", "offset")
            .mapInPandas(run, schema))


def previous_offset_handler(part: pd.DataFrame, state: dict) -> pd.DataFrame:
    """Order-dependent example handler: each record's predecessor offset in its partition."""
    prev = part["offset"].shift(1)
    if len(part):
        prev.iloc[0] = state.get("last")
        state["last"] = int(part["offset"].iloc[-1])
    return pd.DataFrame({"topic": part["topic"], "partition": part["partition"],
                         "offset": part["offset"], "previous_offset": prev.astype("Int64")})
