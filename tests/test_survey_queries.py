"""Questionnaire jobs against their SQL statements, plus checks on hand-built responses."""

from __future__ import annotations

import pytest

from conftest import assert_same
from logloom.operators import surveys
from logloom.plans import survey_queries as sq

CASES = [
    ("template_options", sq.TEMPLATE_OPTIONS_SQL),
    ("active_responses", sq.ACTIVE_RESPONSES_SQL),
    ("survey_tally", sq.SURVEY_TALLY_SQL),
    ("survey_question_summary", sq.SURVEY_QUESTION_SUMMARY_SQL),
    ("template_registry_audit", sq.TEMPLATE_REGISTRY_AUDIT_SQL),
    ("survey_result_job", sq.SURVEY_RESULT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_survey_jobs_match_sql(spark, request, name, sql, where):
    base = request.getfixturevalue(where)
    assert_same(getattr(sq, name)(spark, base), base, sql)


def _small(spark):
    registry = spark.createDataFrame(
        [("001", "f1", True), ("002", "f1", False), ("003", "gone", True)],
        "template_id string, template_file_path string, active boolean")
    q = "array<struct<questionId:string,question:string,answer:string,options:array<struct<label:string,value:string>>>>"
    files = spark.createDataFrame(
        [("f1", [("1", "Q1", "", [("x", "A"), ("y", "B")]), ("2", "Q2", "", [("z", "A"), (None, "C")])])],
        f"template_file_path string, questions {q}")
    responses = spark.createDataFrame([
        (1, "001", [("1", "A"), ("2", "C")]),
        (1, "001", [("1", "A"), ("2", "C")]),          # resubmitted copy
        (2, "001", [("1", "a"), ("2", ""), ("9", "A")]),  # wrong case, empty, unknown question
        (3, "001", [("1", "B"), ("1", "B"), ("1", "A")]),  # same question answered more than once
        (4, "001", None),
        (5, "002", [("1", "A")]),
        (6, " 001", [("1", "A")]),
        (7, "003", [("1", "A")]),
    ], "response_id long, template_id string, answers array<struct<question_id:string,answer:string>>")
    return responses, registry, files


def test_small_tally_and_validation(spark):
    responses, registry, files = _small(spark)
    options = surveys.template_options(surveys.active_templates(registry, files), files)
    tally = {(r.question_id, r.option_value): r.votes for r in surveys.tally(responses, options).collect()}
    assert tally == {("1", "A"): 2, ("1", "B"): 1, ("2", "A"): 0, ("2", "C"): 1}
    v = {r.response_id: r for r in surveys.validate_responses(responses, registry, files).collect()}
    assert v[1].valid and not v[2].valid
    assert (v[2].unknown_questions, v[2].bad_answers, v[2].repeated_questions) == (1, 1, 0)
    assert v[3].repeated_questions == 1 and not v[3].valid
    assert v[4].null_answers and v[4].unknown_questions is None
    assert v[5].known and not v[5].active
    assert not v[6].known and not v[7].file_present
    summary = {r.question_id: (r.responses, r.answered, r.unanswered)
               for r in surveys.question_summary(responses, registry, files).collect()}
    assert summary == {"1": (4, 2, 2), "2": (4, 1, 3)}
    doc = surveys.result_documents(responses, registry, files).collect()
    assert len(doc) == 1 and doc[0].totalNumber == "4"
    assert [(a.label, a.value) for a in doc[0].statistics[0].answers] == [("A", 2), ("B", 1)]


def _python_validation(base):
    import pyarrow.parquet as pq_
    registry = {r["template_id"]: r for r in pq_.read_table(f"{base}/template_registry.parquet").to_pylist()}
    files = {r["template_file_path"]: r["questions"] for r in pq_.read_table(f"{base}/template_files.parquet").to_pylist()}
    out = {}
    for r in pq_.read_table(f"{base}/survey_responses.parquet").to_pylist():
        reg = registry.get(r["template_id"]) if r["template_id"] is not None else None
        known = reg is not None
        active = known and bool(reg["active"])
        questions = files.get(reg["template_file_path"]) if known else None
        file_present = questions is not None
        null_answers = r["answers"] is None
        unknown = bad = repeated = None
        if file_present and not null_answers:
            opts = {}
            for q in questions:
                if q["questionId"] is not None:
                    opts.setdefault(q["questionId"], set()).update(o["value"] for o in (q["options"] or []))
            qids = [a["question_id"] for a in r["answers"]]
            unknown = sum(1 for a in r["answers"] if a["question_id"] not in opts)
            bad = sum(1 for a in r["answers"] if a["question_id"] in opts and a["answer"] not in (None, "")
                      and a["answer"] not in opts[a["question_id"]])
            repeated = len({q for q in qids if qids.count(q) > 1})
        valid = active and file_present and not null_answers and unknown == 0 and bad == 0 and repeated == 0
        out[r["response_id"]] = (r["template_id"], known, active, file_present, null_answers, unknown, bad, repeated, valid)
    return out


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_response_validation_matches_python(spark, request, where):
    base = request.getfixturevalue(where)
    got = {r.response_id: tuple(r)[1:] for r in sq.survey_response_validation(spark, base).collect()}
    assert got == _python_validation(base)
