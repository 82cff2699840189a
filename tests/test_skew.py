"""A made-up log where one key holds a third of all records (plus replayed copies): the
key audits and folds must still match a plain pandas computation."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from conftest import rows_of
from logloom import schemas
from logloom.operators import changelog, records as rec
from logloom.sources import log as logsrc


def _skewed_log(spark):
    rnd = random.Random(11)
    rows = []
    base = dt.datetime(2026, 1, 1)
    for p in (0, 1):
        for o in range(3000):
            key = "key-7" if rnd.random() < 1 / 3 else rnd.choice([None, f"key-{rnd.randrange(50)}"])
            value = None if rnd.random() < 0.05 else f"value-{rnd.randrange(10**6)}"
            ts = base + dt.timedelta(seconds=rnd.randrange(10**6))
            rows.append(("test", p, o, key, value, ts))
    rows += rows[100:400]  # replayed copies
    return spark.createDataFrame(rows, schemas.LOG), pd.DataFrame(rows, columns=schemas.LOG.fieldNames())


def test_hot_key_audits_match_pandas(spark):
    log, pdf = _skewed_log(spark)
    recs = logsrc.dedupe_records(log.select("topic", "partition", "offset", "key"))
    d = pdf.drop_duplicates(["topic", "partition", "offset"])
    counts = d.dropna(subset=["key"]).groupby("key").size()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.key, r.records) for r in rec.hot_keys(recs, 10).orderBy("rank").collect()]
    assert got == top
    spread = d.dropna(subset=["key"]).groupby("key")["partition"].nunique()
    audit = {r.key: (r.partitions, r.records) for r in rec.key_partition_audit(recs).collect()}
    assert audit == {k: (int(spread[k]), int(counts[k])) for k in spread.index if spread[k] >= 2}
    balance = {r.partition: (r.records, r.null_keys) for r in rec.partition_balance(recs).collect()}
    assert balance == {p: (len(g), int(g["key"].isna().sum())) for p, g in d.groupby("partition")}


def test_hot_key_latest_value_matches_pandas(spark):
    log, pdf = _skewed_log(spark)
    d = pdf.drop_duplicates(["topic", "partition", "offset"]).dropna(subset=["key"])
    last = d.sort_values(["ts", "partition", "offset"]).groupby("key").tail(1)
    want = sorted((k, v) for k, v in zip(last["key"], last["value"]) if v is not None)
    got = rows_of(changelog.latest_by_key(log, "key", ["ts", "partition", "offset"]))
    assert got == sorted(want, key=repr)
