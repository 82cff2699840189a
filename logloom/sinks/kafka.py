"""Writing records to Kafka through Spark's ``kafka`` sink (needs the Kafka connector jar).

Spark's Kafka sink is at-least-once and returns no receipts; jobs that need receipts
or all-or-nothing batches write to a file log instead (``logloom.sinks.log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_frame(records: DataFrame, topic_col: str = "topic", partition_col: str | None = "partition") -> DataFrame:
    """Records shaped for the Kafka sink: binary key and value, topic, and an explicit
    partition when a router chose one (omit it to let the producer's default hash choose)."""
    cols = [F.col(topic_col).alias("topic"), F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value")]
    if partition_col:
        cols.append(F.col(partition_col).cast("int").alias("partition"))
    return records.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, extra: dict[str, str] | None = None) -> None:
    """Batch write of already shaped records (see ``kafka_frame``)."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .options(**(extra or {})).save())


def stream_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str, output_mode: str = "append",
                    extra: dict[str, str] | None = None):
    """Streaming write of shaped records; ``update`` mode sends a changelog of an aggregate."""
    return (records.writeStream.format("kafka").outputMode(output_mode)
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint).options(**(extra or {})).start())
