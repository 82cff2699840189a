"""The stages together, on small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from logloom.llm import language_spans


@pytest.mark.parametrize("rows", [[], [(1, "some words", None), (2, "12 -- 34", None), (3, None, None), (4, "梦", None)]])
def test_documents_with_letters_stay_when_none_is_labelled(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spans = language_spans.label_spans(docs, language_spans.learn(docs)).collect()
    assert [(r.lang_pred, r.score, r.spans) for r in spans] == [("und", 0.0, [])] * len(rows)
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 4][:len(rows)]
