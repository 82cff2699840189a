"""Batch jobs over the text topic: tokens, word counts, running counts and word sketches.

Each job reads ``log_records`` from ``base_dir``, keeps one copy of every stored record
and tokenizes the ``stream-in`` values (see ``logloom.functions.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import codecs
from logloom.functions.routing import hash_partition
from logloom.functions.text import explode_tokens
from logloom.operators import changelog, produce, words
from logloom.operators.numbering import with_range_blocks
from logloom.plans.common import CHANGELOG_TOPIC, TEXT_TOPIC, log_table, records
from logloom.session import new_work_dir, stored
from logloom.sinks.log import write_log
from logloom.sources import log as logsrc
from logloom.sources.tables import read_table

# Text-topic records, one per (topic, partition, offset), as a DuckDB view body.
TEXT_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value
FROM log_records WHERE topic = 'stream-in'
"""

# Full Unicode lower case in DuckDB: its lower() maps code point by code point, so the
# two context rules of the full mapping are applied first: capital I with dot above
# becomes i + combining dot, and a capital sigma ending a word becomes final sigma.
UNICODE_LOWER_SQL = (
    "lower(regexp_replace(replace(value, '\u0130', 'i\u0307'), "
    "'(\\p{L})\u03a3(\\P{L}|$)', '\\1\u03c2\\2', 'g'))")

# Tokens of each text record with their 0-based position.
TEXT_TOKENS_SQL = f"""
WITH rec AS ({TEXT_RECORDS_SQL}),
arr AS (
  SELECT topic, "partition", "offset", "key",
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim({UNICODE_LOWER_SQL}, ' '), ' ') END AS toks
  FROM rec WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", "key",
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM arr
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt FROM ({TEXT_TOKENS_SQL}) GROUP BY word
"""

RUNNING_WORD_COUNTS_SQL = f"""
SELECT "partition", "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY "partition", "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({TEXT_TOKENS_SQL})
"""


TRENDING_WORDS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", CAST(timezone('UTC', ts) AS DATE) AS day FROM log_records WHERE topic = 'stream-in'),
c AS (SELECT day, word, count(*) AS cnt FROM ({TEXT_TOKENS_SQL}) JOIN r USING ("partition", "offset") GROUP BY day, word),
b AS (SELECT c.day, c.word, c.cnt, coalesce(p.cnt, 0) AS previous_cnt FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt - previous_cnt DESC, word) AS INTEGER) AS rank, word, cnt, previous_cnt
FROM b WHERE cnt > previous_cnt QUALIFY rank <= 10
"""


def text_records(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return records(spark, base_dir, [TEXT_TOPIC], columns)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every word of the text topic."""
    return words.word_count(text_records(spark, base_dir, ["value"]))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per text record and token, keeping the record's key and position."""
    return words.line_tokens(text_records(spark, base_dir, ["key", "value"]))


def running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with that word's running count in (partition, offset, pos) order."""
    return words.running_counts(text_records(spark, base_dir, ["value"]))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct words. Replayed copies repeat words already
    seen, so the sketch reads the log without a dedup shuffle."""
    text = logsrc.subscribe(log_table(spark, base_dir), [TEXT_TOPIC]).select("value")
    return words.approx_distinct_words(explode_tokens(text, keep=[]))


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with at least 0.5% of all tokens, from bounded-memory heavy-hitter summaries."""
    toks = explode_tokens(text_records(spark, base_dir, ["value"]), keep=[]).select("word")
    return words.approx_heavy_words(toks)


def token_total(spark: SparkSession, base_dir: str) -> int:
    return explode_tokens(text_records(spark, base_dir, ["value"]), keep=[]).count()


def trending_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day, the ten words of the text topic whose counts rose most over the day before."""
    return words.trending_words(text_records(spark, base_dir, ["value", "ts"]))


def word_count_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recount the text topic and append a correction to the changelog for every word whose stored count is wrong.

    Corrections follow the changelog's last record in time and in offsets, so they are each word's latest.
    """
    wire = read_table(spark, base_dir, "wire_records").where(F.col("topic") == CHANGELOG_TOPIC)
    counts = changelog.fold_counts(changelog.changelog_records(wire)[0])
    wrong = stored(changelog.count_corrections(word_count(spark, base_dir), counts), "corrections")
    last = wire.agg(F.max("ts")).first()[0]
    later = F.lit(last) + F.expr("interval 1 microsecond") if last else F.current_timestamp()
    routed = with_range_blocks(wrong.withColumn("partition", hash_partition(F.col("word"), 2)), ["word"])
    numbered = produce.assign_offsets(routed, produce.end_offsets(wire, CHANGELOG_TOPIC), "partition", ["word"],
                                      {"_b": F.col("_block")})
    write_log(numbered.select(F.lit(CHANGELOG_TOPIC).alias("topic"), "partition", F.col("new_offset").alias("offset"),
                              codecs.encode_utf8(F.col("word")).alias("key"), codecs.encode_long(F.col("cnt")).alias("value"),
                              later.alias("ts")), new_work_dir(spark, "changelog-corrections"))
    return wrong
