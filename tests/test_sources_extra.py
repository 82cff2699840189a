"""Template documents read from JSON files, rekeying, and the incremental stream consumer."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import handlers
from logloom.operators.records import rekey
from logloom.sources.tables import stream_path
from logloom.sources.templates import read_template_documents
from logloom.streaming import jobs
from logloom.streaming.batches import run_until_done


def test_template_documents_keep_file_order(spark):
    root = tempfile.mkdtemp(prefix="templates-")
    os.makedirs(f"{root}/templates")
    # a made-up two-question template
    doc = [{"questionId": "1", "question": "Q one", "answer": "",
            "options": [{"label": "first", "value": "A"}, {"label": "second", "value": "B"}]},
           {"questionId": "2", "question": "Q two", "answer": "", "options": [{"label": "x", "value": "C"}]}]
    with open(f"{root}/templates/t.json", "w") as fh:
        json.dump(doc, fh, indent=2)
    got = read_template_documents(spark, f"{root}/templates", base=root).collect()
    assert len(got) == 1 and got[0].template_file_path == "templates/t.json"
    assert [q.questionId for q in got[0].questions] == ["1", "2"]
    assert [o.value for o in got[0].questions[0].options] == ["A", "B"]


def test_rekey_drops_null_keys(spark):
    df = spark.createDataFrame([("a", "x y"), ("b", None)], "key string, value string")
    out = rekey(df, F.col("value")).collect()
    assert [(r.key, r.value) for r in out] == [("x y", "x y")]


def test_stream_consumer_records_positions_after_handling(spark, odd):
    src = tempfile.mkdtemp(prefix="consumer-")
    log = spark.read.parquet(f"{odd}/log_records.parquet").where("topic = 'test'")
    log.write.parquet(f"{src}/in")

    def handler(batch):
        return batch.select("topic", "partition", "offset", handlers.record_line_handler(batch).alias("line"))

    def start():
        return jobs.start_consumer(stream_path(spark, f"{src}/in", schemas.LOG), handler,
                                   f"{src}/out", f"{src}/cp", "g")

    run_until_done(start)
    run_until_done(start)
    handled = spark.read.parquet(f"{src}/out/handled")
    assert handled.count() == log.select("partition", "offset").distinct().count()
    pos = {(r.partition, r.next_offset) for r in jobs.read_positions(spark, f"{src}/out").collect()}
    ends = {(r[0], r[1] + 1) for r in log.groupBy("partition").agg(F.max("offset")).collect()}
    assert pos == ends
