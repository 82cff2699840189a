"""Option building for the Kafka and JDBC connectors (the connectors themselves are not
installed here) and the shape of records handed to the Kafka sink."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from logloom.functions import codecs
from logloom.sinks.kafka import kafka_frame
from logloom.sources import jdbc, log as logsrc


def test_kafka_options_mirror_subscribe_assign_and_seek():
    opts = logsrc.kafka_options("broker:9092", topics=["test", "stream-in"],
                                starting_offsets={"test": {0: 100}}, max_offsets_per_trigger=5,
                                extra={"kafka.security.protocol": "SSL"})
    assert opts["subscribe"] == "test,stream-in"
    assert json.loads(opts["startingOffsets"]) == {"test": {"0": 100}}
    assert opts["maxOffsetsPerTrigger"] == "5" and opts["kafka.security.protocol"] == "SSL"
    assigned = logsrc.kafka_options("broker:9092", assign_partitions={"test": [0, 1, 2]})
    assert json.loads(assigned["assign"]) == {"test": [0, 1, 2]}


def test_jdbc_options_read_above_last_id_in_stripes():
    opts = jdbc.jdbc_options("jdbc:mysql://db/app", "users", "id", 41, 1000, num_partitions=4)
    assert "id > 41" in opts["dbtable"]
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("42", "1001", "4")
    first = jdbc.jdbc_options("jdbc:mysql://db/app", "users", "id", None, 10)
    assert "WHERE" not in first["dbtable"] and (first["lowerBound"], first["upperBound"]) == ("1", "11")


def test_kafka_frame_encodes_changelog(spark):
    counts = spark.createDataFrame([("hello", 3)], "word string, cnt long")
    wire = counts.select(F.lit("stream-out").alias("topic"), F.col("word").alias("key"),
                         codecs.encode_long(F.col("cnt")).alias("value"))
    row = kafka_frame(wire, partition_col=None).first()
    assert bytes(row.key) == b"hello" and bytes(row.value) == (3).to_bytes(8, "big")
