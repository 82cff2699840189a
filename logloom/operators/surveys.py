"""Questionnaires: templates, responses, votes, tallies and nested result documents.

The registry and the template files are small fixed dimensions; Spark broadcasts them
(after a size check) into joins with the responses, which grow with the data. A vote
is a distinct (response_id, question_id, answer) whose answer equals one of the
question's option values exactly. Template ids, question ids and answers all compare
exactly: no trimming, re-padding or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


OPTION_KEY = ["template_id", "question_id", "option_value"]


def _distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id. Resubmissions repeat whole rows, so in batch a hash
    distinct over all columns drops them; a stream keeps only the ids in its state."""
    if responses.isStreaming:
        return responses.dropDuplicates(["response_id"])
    return responses.dropDuplicates()


def template_questions(registry: DataFrame, files: DataFrame) -> DataFrame:
    """One row per registry template and question of its file, with the question's position."""
    joined = registry.join(files, "template_file_path")
    return joined.select("template_id", "active", "template_file_path",
                         F.posexplode("questions").alias("question_pos", "q"))


def template_options(registry: DataFrame, files: DataFrame) -> DataFrame:
    """One row per registry template, question and option, positions as in the file."""
    q = template_questions(registry, files)
    return q.select("template_id", "active", "question_pos",
                    F.col("q.questionId").alias("question_id"), F.col("q.question").alias("question"),
                    F.posexplode("q.options").alias("option_pos", "o")) \
        .select("template_id", "active", "question_pos", "question_id", "question", "option_pos",
                F.col("o.label").alias("option_label"), F.col("o.value").alias("option_value"))


def active_templates(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Active registry templates whose file exists."""
    return registry.where("active").join(files.select("template_file_path"), "template_file_path", "left_semi")


def active_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct responses whose template id exactly equals an active template's id."""
    active = registry.where("active").select("template_id")
    return _distinct_responses(responses).join(active, "template_id", "left_semi")


def votes(responses: DataFrame, options: DataFrame) -> DataFrame:
    """Distinct (template_id, question_id, option_value, response_id) votes.

    ``options`` lists the options of the templates that count. Answers are matched to
    them in a join before the distinct, so only real votes are shuffled.
    Copies of a response give the same votes, so they need no separate dedup.
    """
    opts = options.select(*OPTION_KEY).distinct()
    answers = responses.select("response_id", "template_id", F.explode("answers").alias("a")) \
        .select("response_id", "template_id", F.col("a.question_id").alias("question_id"),
                F.col("a.answer").alias("option_value"))
    return answers.join(opts, OPTION_KEY).distinct()


def tally(responses: DataFrame, options: DataFrame) -> DataFrame:
    """Votes per option of the counted templates, with 0 for options nobody chose."""
    counted = votes(responses, options).groupBy(*OPTION_KEY).agg(F.count(F.lit(1)).alias("votes"))
    return options.join(counted, OPTION_KEY, "left").withColumn("votes", F.coalesce("votes", F.lit(0)).cast("long"))


PAIR_KEY = ["template_id", "question_a", "option_a", "question_b", "option_b"]


def _option_pairs(options: str) -> Column:
    """Every two options of different questions in an array of options, the earlier question first."""
    def with_later(a: Column) -> Column:
        later = F.filter(options, lambda b: b["question_pos"] > a["question_pos"])
        return F.transform(later, lambda b: F.struct(
            a["question_id"].alias("question_a"), a["option_value"].alias("option_a"),
            b["question_id"].alias("question_b"), b["option_value"].alias("option_b")))
    return F.flatten(F.transform(options, with_later))


def crosstab(responses: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Per active template and pair of options of two questions: the responses that chose both, or 0.

    A template's options form one array, which joins its responses; options chosen and their pairs are
    found inside the row. In a file, null question ids and option values are skipped, and of
    questions with equal ids only the first counts.
    """
    named = Window.partitionBy("template_id", "question_id").orderBy("question_pos")
    questions = (template_questions(active_templates(registry, files), files)
                 .select("template_id", "question_pos", F.col("q.questionId").alias("question_id"), "q.options")
                 .where("question_id is not null").withColumn("_nth", F.row_number().over(named)).where("_nth = 1"))
    options = questions.select("template_id", "question_pos", "question_id", F.explode("options.value").alias("option_value")) \
        .where("option_value is not null")
    menus = options.groupBy("template_id").agg(
        F.collect_set(F.struct("question_pos", "question_id", "option_value")).alias("menu"))
    chosen = F.filter("menu", lambda o: F.exists("answers", lambda a: (a["question_id"] == o["question_id"])
                                                 & (a["answer"] == o["option_value"])))
    counts = (responses.join(menus, "template_id").select("response_id", "template_id", chosen.alias("chosen"))
              .where(F.size("chosen") > 1).distinct()  # copies choose the same
              .select("template_id", F.inline(_option_pairs("chosen")))
              .groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("responses")))
    return (menus.select("template_id", F.inline(_option_pairs("menu"))).join(counts, PAIR_KEY, "left")
            .select(*PAIR_KEY, F.coalesce("responses", F.lit(0)).alias("responses")))


def response_totals(responses: DataFrame, templates: DataFrame) -> DataFrame:
    """Distinct responses per counted template (null answers included)."""
    t = templates.select("template_id")
    return (responses.select("template_id", "response_id").join(t, "template_id", "left_semi")
            .distinct().groupBy("template_id").agg(F.count(F.lit(1)).alias("responses")))


def question_summary(responses: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Per counted template and question: responses, answered and unanswered."""
    templates = active_templates(registry, files)
    questions = template_questions(templates, files).select(
        "template_id", F.col("q.questionId").alias("question_id"))
    options = template_options(templates, files)
    answered = (votes(responses, options).select("template_id", "question_id", "response_id").distinct()
                .groupBy("template_id", "question_id").agg(F.count(F.lit(1)).alias("answered")))
    totals = response_totals(responses, templates)
    return (questions.distinct().join(totals, "template_id", "left").join(answered, ["template_id", "question_id"], "left")
            .select("template_id", "question_id",
                    F.coalesce("responses", F.lit(0)).alias("responses"),
                    F.coalesce("answered", F.lit(0)).alias("answered"))
            .withColumn("unanswered", F.col("responses") - F.col("answered")))


def registry_audit(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Per registry template: missing file, templates sharing its file, and its question count."""
    f = files.select("template_file_path", F.size("questions").alias("questions"), F.lit(True).alias("_has"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("template_file_path")) - 1
    return (registry.join(f, "template_file_path", "left")
            .select("template_id", "template_file_path", "active",
                    F.col("_has").isNull().alias("file_missing"),
                    shared.cast("long").alias("shared_with"),
                    F.col("questions").cast("int").alias("questions")))


def question_maps(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Per template with a file: a map from question id to its option values."""
    opts = template_questions(registry, files).select(
        "template_id", F.col("q.questionId").alias("question_id"),
        F.coalesce(F.transform("q.options", lambda o: o["value"]), F.array().cast("array<string>")).alias("values"))
    per_q = (opts.where(F.col("question_id").isNotNull())
             .groupBy("template_id", "question_id")
             .agg(F.array_compact(F.array_distinct(F.flatten(F.collect_list("values")))).alias("values")))
    return per_q.groupBy("template_id").agg(
        F.map_from_entries(F.collect_list(F.struct("question_id", "values"))).alias("qmap"))


def validate_responses(responses: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Flag every distinct response with the reasons it cannot be counted.

    The per-template question maps are a small side of a join; each response is checked inside its
    own row with higher-order functions, so no response is shuffled after the dedup.
    """
    reg = (registry.select("template_id", "active", "template_file_path")
                             .join(files.select("template_file_path", F.lit(True).alias("_file")),
                                   "template_file_path", "left")
                             .join(question_maps(registry, files), "template_id", "left")
                             .select("template_id", F.lit(True).alias("known"), "active", "_file", "qmap"))
    r = _distinct_responses(responses).join(reg, "template_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    file_present = known & F.coalesce(F.col("_file"), F.lit(False))
    null_answers = F.col("answers").isNull()
    checked = file_present & ~null_answers
    qids = F.transform("answers", lambda a: a["question_id"])

    def in_file(a):
        return F.coalesce(F.map_contains_key(F.col("qmap"), F.coalesce(a["question_id"], F.lit("\u0000"))), F.lit(False))

    unknown = F.size(F.filter("answers", lambda a: ~in_file(a)))
    bad = F.size(F.filter("answers", lambda a: in_file(a) & a["answer"].isNotNull() & (a["answer"] != "")
                          & ~F.array_contains(F.element_at(F.col("qmap"), a["question_id"]), a["answer"])))
    # Distinct question ids given more than once: sort the ids, then count the places
    # where an id equals its predecessor but not the one before that (n log n per row).
    ordered = F.array_sort(qids)
    n = F.size(ordered)

    def at(i):
        return F.element_at(ordered, i)

    def starts_repeat(i):
        first_of_run = (i == 2) | ~at(i - 1).eqNullSafe(at(F.greatest(i - 2, F.lit(1))))
        return at(i).eqNullSafe(at(i - 1)) & first_of_run

    repeated = F.when(n >= 2, F.size(F.filter(F.sequence(F.lit(2), n), starts_repeat))).otherwise(0)
    out = r.select(
        "response_id", "template_id", known.alias("known"),
        (known & F.coalesce(F.col("active"), F.lit(False))).alias("active"),
        file_present.alias("file_present"), null_answers.alias("null_answers"),
        F.when(checked, unknown).cast("long").alias("unknown_questions"),
        F.when(checked, bad).cast("long").alias("bad_answers"),
        F.when(checked, repeated).cast("long").alias("repeated_questions"))
    valid = (F.col("active") & F.col("file_present") & ~F.col("null_answers")
             & (F.col("unknown_questions") == 0) & (F.col("bad_answers") == 0) & (F.col("repeated_questions") == 0))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def result_documents(responses: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """One nested result per counted template: totalNumber and per-question option votes in file order."""
    templates = active_templates(registry, files)
    options = template_options(templates, files)
    counted = tally(responses, options)
    per_option = (counted.groupBy("template_id", "question_pos")
                  .agg(F.array_sort(F.collect_list(F.struct(
                      "option_pos", F.col("option_value").alias("label"), F.col("votes").alias("value"))))
                       .alias("_opts")))
    questions = template_questions(templates, files).select(
        "template_id", "question_pos", F.col("q.questionId").alias("question_id"), F.col("q.question").alias("question"))
    per_question = (questions.join(per_option, ["template_id", "question_pos"], "left")
                    .withColumn("_opts", F.coalesce("_opts", F.array().cast(
                        "array<struct<option_pos:int,label:string,value:bigint>>"))))
    stats = per_question.groupBy("template_id").agg(F.array_sort(F.collect_list(F.struct(
        "question_pos", F.col("question_id").alias("questionId"), "question",
        F.transform("_opts", lambda o: F.struct(o["label"].alias("label"), o["value"].alias("value"))).alias("answers"))))
        .alias("_stats"))
    totals = response_totals(responses, templates)
    return (templates.select("template_id").join(stats, "template_id", "left").join(totals, "template_id", "left")
            .select(F.col("template_id").alias("templateId"),
                    F.coalesce("responses", F.lit(0)).cast("string").alias("totalNumber"),
                    F.coalesce(F.transform("_stats", lambda s: F.struct(
                        s["questionId"].alias("questionId"), s["question"].alias("question"),
                        s["answers"].alias("answers"))),
                        F.array().cast("array<struct<questionId:string,question:string,"
                                       "answers:array<struct<label:string,value:bigint>>>>")).alias("statistics")))
