"""Questionnaire jobs: template flattening, validation, vote tallies and result documents.

Tables: ``template_registry`` (template id, file path, active), ``template_files``
(the questions and options of each file) and ``survey_responses`` (submitted answers;
resubmissions repeat whole rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom import schemas
from logloom.operators import surveys
from logloom.session import new_work_dir
from logloom.sources.tables import read_table

# Options of every registry template whose file exists, in file order.
TEMPLATE_OPTIONS_SQL = """
WITH q AS (SELECT r.template_id, r.active, unnest(f.questions) AS q,
                  generate_subscripts(f.questions, 1) - 1 AS question_pos
           FROM template_registry r JOIN template_files f USING (template_file_path)),
o AS (SELECT template_id, active, question_pos, q.questionId AS question_id, q.question AS question,
             unnest(q.options) AS o, CAST(generate_subscripts(q.options, 1) - 1 AS INTEGER) AS option_pos FROM q)
SELECT template_id, active, question_id, question, option_pos, o.label AS option_label, o.value AS option_value FROM o
"""

ACTIVE_RESPONSES_SQL = """
SELECT DISTINCT s.response_id, s.template_id, s.answers, s.submitted_at
FROM survey_responses s JOIN template_registry r ON s.template_id = r.template_id AND r.active
"""

# Options of the counted templates (active, file present) with question positions.
COUNTED_OPTIONS_SQL = """
WITH q AS (SELECT r.template_id, unnest(f.questions) AS q, generate_subscripts(f.questions, 1) - 1 AS question_pos
           FROM template_registry r JOIN template_files f USING (template_file_path) WHERE r.active),
o AS (SELECT template_id, question_pos, q.questionId AS question_id, q.question AS question,
             unnest(q.options) AS o, generate_subscripts(q.options, 1) - 1 AS option_pos FROM q)
SELECT template_id, question_pos, question_id, question, option_pos, o.label AS option_label, o.value AS option_value
FROM o
"""

SURVEY_VOTES_SQL = f"""
WITH opts AS ({COUNTED_OPTIONS_SQL}),
a AS (SELECT response_id, template_id, unnest(answers) AS a FROM survey_responses),
v AS (SELECT DISTINCT a.response_id, a.template_id, a.a.question_id AS question_id, a.a.answer AS option_value FROM a)
SELECT opts.template_id, opts.question_pos, opts.question_id, opts.question, opts.option_pos,
       opts.option_value, opts.option_label, count(v.response_id) AS votes
FROM opts LEFT JOIN v ON v.template_id = opts.template_id AND v.question_id = opts.question_id
                     AND v.option_value = opts.option_value
GROUP BY ALL
"""

SURVEY_TALLY_SQL = f"""
SELECT template_id, question_id, option_value, option_label, votes FROM ({SURVEY_VOTES_SQL})
"""

SURVEY_QUESTION_SUMMARY_SQL = """
WITH t AS (SELECT r.template_id, f.questions FROM template_registry r JOIN template_files f USING (template_file_path)
           WHERE r.active),
q AS (SELECT DISTINCT template_id, unnest(questions).questionId AS question_id FROM t),
opts AS (SELECT template_id, q.questionId AS question_id, unnest(q.options).value AS option_value
         FROM (SELECT template_id, unnest(questions) AS q FROM t)),
resp AS (SELECT template_id, count(DISTINCT response_id) AS responses FROM survey_responses GROUP BY template_id),
a AS (SELECT response_id, template_id, unnest(answers) AS a FROM survey_responses),
ans AS (SELECT a.template_id, a.a.question_id AS question_id, count(DISTINCT a.response_id) AS answered
        FROM a JOIN opts ON opts.template_id = a.template_id AND opts.question_id = a.a.question_id
                        AND opts.option_value = a.a.answer
        GROUP BY ALL)
SELECT q.template_id, q.question_id, coalesce(resp.responses, 0) AS responses, coalesce(ans.answered, 0) AS answered,
       coalesce(resp.responses, 0) - coalesce(ans.answered, 0) AS unanswered
FROM q LEFT JOIN resp USING (template_id) LEFT JOIN ans USING (template_id, question_id)
"""

# Options of the first question with each id, and the distinct options that each response chose.
SURVEY_CROSSTAB_SQL = """
WITH q AS (SELECT template_id, unnest(questions) AS q, generate_subscripts(questions, 1) AS pos
           FROM template_registry JOIN template_files USING (template_file_path) WHERE active),
f AS (SELECT template_id, pos, q.questionId AS question, q.options AS options FROM q WHERE q.questionId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY template_id, q.questionId ORDER BY pos) = 1),
o AS (SELECT DISTINCT template_id, pos, question, value FROM (SELECT *, unnest(options).value AS value FROM f)
      WHERE value IS NOT NULL),
a AS (SELECT response_id, template_id, unnest(answers) AS a FROM survey_responses),
c AS (SELECT DISTINCT response_id, o.* FROM a JOIN o ON o.template_id = a.template_id AND o.question = a.a.question_id
                                                    AND o.value = a.a.answer),
n AS (SELECT x.template_id, x.question AS qa, x.value AS va, y.question AS qb, y.value AS vb, count(*) AS n
      FROM c x JOIN c y ON x.response_id = y.response_id AND x.template_id = y.template_id AND x.pos < y.pos GROUP BY ALL)
SELECT x.template_id, x.question AS question_a, x.value AS option_a, y.question AS question_b, y.value AS option_b,
       coalesce(n.n, 0) AS responses
FROM o x JOIN o y ON x.template_id = y.template_id AND x.pos < y.pos
LEFT JOIN n ON n.template_id = x.template_id AND qa = x.question AND va = x.value AND qb = y.question AND vb = y.value
"""

TEMPLATE_REGISTRY_AUDIT_SQL = """
SELECT r.template_id, r.template_file_path, r.active, f.template_file_path IS NULL AS file_missing,
       count(*) OVER (PARTITION BY r.template_file_path) - 1 AS shared_with,
       CAST(len(f.questions) AS INTEGER) AS questions
FROM template_registry r LEFT JOIN template_files f USING (template_file_path)
"""

SURVEY_RESULT_SQL = f"""
WITH v AS ({SURVEY_VOTES_SQL}),
qs AS (SELECT template_id, question_pos, question_id, question,
              list({{'label': option_value, 'value': votes}} ORDER BY option_pos) AS answers
       FROM v GROUP BY ALL),
docs AS (SELECT template_id, list({{'questionId': question_id, 'question': question, 'answers': answers}}
                                   ORDER BY question_pos) AS statistics FROM qs GROUP BY template_id),
tot AS (SELECT template_id, count(DISTINCT response_id) AS n FROM survey_responses GROUP BY template_id)
SELECT d.template_id AS templateId, CAST(coalesce(tot.n, 0) AS VARCHAR) AS totalNumber, d.statistics
FROM docs d LEFT JOIN tot USING (template_id)
"""


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "survey_responses"), read_table(spark, base_dir, "template_registry"),
            read_table(spark, base_dir, "template_files"))


def template_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry template flattened to one row per question and option."""
    _, registry, files = _tables(spark, base_dir)
    return surveys.template_options(registry, files).select(
        "template_id", "active", "question_id", "question", "option_pos", "option_label", "option_value")


def active_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct responses to active templates (exact template id match)."""
    responses, registry, _ = _tables(spark, base_dir)
    return surveys.active_responses(responses, registry).select(
        "response_id", "template_id", "answers", "submitted_at")


def survey_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes per option of active templates with files, zeros included."""
    responses, registry, files = _tables(spark, base_dir)
    options = surveys.template_options(surveys.active_templates(registry, files), files)
    return surveys.tally(responses, options).select(
        "template_id", "question_id", "option_value", "option_label", "votes")


def survey_question_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses, answered and unanswered per active template and question."""
    return surveys.question_summary(*_tables(spark, base_dir))


def survey_crosstab_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two questions of an active template, how many responses chose each pair of options."""
    return surveys.crosstab(*_tables(spark, base_dir))


def template_registry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry templates checked against the files: missing and shared files, question counts."""
    _, registry, files = _tables(spark, base_dir)
    return surveys.registry_audit(registry, files)


def survey_response_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every response checked against its template; valid and invalid ones are written apart."""
    checked = surveys.validate_responses(*_tables(spark, base_dir))
    work = new_work_dir(spark, "survey-validation")
    checked.write.partitionBy("valid").parquet(work)
    return spark.read.schema(checked.schema).parquet(work).select(*checked.columns)


def survey_result_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested result document per active template, also written as JSON lines."""
    docs = surveys.result_documents(*_tables(spark, base_dir))
    target = new_work_dir(spark, "survey-results")
    docs.write.json(target)
    return spark.read.schema(schemas.SURVEY_RESULT).json(target)
