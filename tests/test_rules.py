"""Small rules: deletions with long names, options without a value."""

from __future__ import annotations

import datetime

from logloom.operators import surveys, users


def test_deletion_applies_whatever_name_it_carries(spark):
    at = datetime.datetime(2026, 1, 1)
    changes = spark.createDataFrame([(1, 7, "x" * 30, 1, True, at), (2, 8, "x" * 30, 1, None, at), (3, 9, "x" * 30, 1, False, at)],
                                    "update_id long, id long, username string, age int, deleted boolean, updated_at timestamp")
    applicable, rejected = users.valid_changes(changes)
    assert [r.id for r in applicable.collect()] == [7] and sorted(r.id for r in rejected.collect()) == [8, 9]


def test_answer_is_bad_beside_an_option_without_value(spark):
    registry = spark.createDataFrame([("001", "f", True)], "template_id string, template_file_path string, active boolean")
    files = spark.createDataFrame([("f", [("1", "?", "", [("a", "A"), ("b", None)])])],
                                  "template_file_path string, questions array<struct<questionId: string, question: string, "
                                  "answer: string, options: array<struct<label: string, value: string>>>>")
    responses = spark.createDataFrame([(1, "001", [("1", "A")], None), (2, "001", [("1", "Z")], None)],
                                      "response_id long, template_id string, answers array<struct<question_id: string, answer: string>>, "
                                      "submitted_at timestamp")
    found = {r.response_id: (r.bad_answers, r.valid) for r in surveys.validate_responses(responses, registry, files).collect()}
    assert found == {1: (0, True), 2: (1, False)}
