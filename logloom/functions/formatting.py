"""Text line styles for printing records and write receipts.

Numbers print as plain decimals and a null key or value prints as ``null``
(``format_string`` follows Java's ``%s``); text is inserted unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three line layouts: a consumed record, a write receipt, and a key:value pair.
RECORD_LINE = "partition = %d, offset = %d, key = %s, value = %s"
RECEIPT_LINE = "topic=%s,partition=%s,offset=%s,key=%s,value=%s"
PAIR_LINE = "%s:%s"


def record_line(partition: Column, offset: Column, key: Column, value: Column) -> Column:
    return F.format_string(RECORD_LINE, partition, offset, key, value)


def receipt_line(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    return F.format_string(RECEIPT_LINE, topic, partition, offset, key, value)


def pair_line(key: Column, value: Column) -> Column:
    return F.format_string(PAIR_LINE, key, value)
