"""Dropping replayed copies from a log stream with one bit of state per offset.

A stream has to remember every record it has passed on, since a copy may arrive in any
later file. Offsets are dense numbers, so the state of each (topic, partition) is kept as
bitmaps over blocks of offsets: 4 KB for 32,768 records, where a key per record would take
two megabytes. A micro-batch only touches the blocks it has records of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logloom.operators.numbering import offset_block
from logloom.session import ship_package

#: Offsets in one bitmap.
BLOCK = 1 << 15


def unseen(offsets: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rows whose offset has no mark in ``seen`` yet, the first of equal ones, which get marked."""
    places, rows = np.unique(offsets % BLOCK, return_index=True)
    new = seen[places] == 0
    seen[places[new]] = 1
    return np.sort(rows[new])


def _first_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BLOCK, np.uint8)
    for records in batches:
        rows = unseen(records["offset"].to_numpy(), seen)
        if len(rows):
            yield records.iloc[rows].drop(columns="_block")
    state.update((np.packbits(seen).tobytes(),))


def first_copies(log: DataFrame) -> DataFrame:
    """The stream's records, one row per (topic, partition, offset), whatever the order of arrival."""
    ship_package(log.sparkSession)
    return (log.withColumn("_block", offset_block(F.col("offset"), BLOCK)).groupBy("topic", "partition", "_block")
            .applyInPandasWithState(_first_copies, log.schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
