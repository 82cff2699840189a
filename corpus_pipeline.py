"""From raw documents to training data: language, repeated lines, near-duplicates, leaks, pieces.

Every stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, in the columns of
``documents``; the last one returns sampled subword segmentations instead. Results of a stage
are written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.contamination import find_leaks
from logloom.llm.language_spans import UNDETERMINED, label_spans, learn
from logloom.llm.line_duplicates import drop_repeated_lines
from logloom.llm.near_duplicates import near_duplicates
from logloom.llm.queries import tokenizer_file
from logloom.llm.subword_samples import load_vocabulary, sample_segmentations
from logloom.llm.tables import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without a letter go, and only those if no document is labelled."""
    model = learn(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    unknown = label_spans(docs, model).filter(f"lang_pred = '{UNDETERMINED}'").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(*docs.columns)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with only the first of equal or nearly equal lines; those left empty go."""
    return drop_repeated_lines(docs)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, at a similarity of 0.8."""
    copies = near_duplicates(docs, percent=80).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a test item."""
    leaked = find_leaks(docs, read(spark, sf_dir, "benchmark")).filter("size(leaks) > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document that is left."""
    return sample_segmentations(docs, load_vocabulary(tokenizer_file()))


STAGES = [
    ("language", identify_language),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", remove_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
