"""Explicit schemas for every table logloom reads. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_KEY = ["topic", "partition", "offset"]

LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

WIRE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

POSITIONS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

USER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

TEMPLATE_REGISTRY = T.StructType([
    T.StructField("template_id", T.StringType()),
    T.StructField("template_file_path", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

OPTION = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])

QUESTION = T.StructType([
    T.StructField("questionId", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("options", T.ArrayType(OPTION)),
])

TEMPLATE_FILES = T.StructType([
    T.StructField("template_file_path", T.StringType()),
    T.StructField("questions", T.ArrayType(QUESTION)),
])

ANSWER = T.StructType([
    T.StructField("question_id", T.StringType()),
    T.StructField("answer", T.StringType()),
])

SURVEY_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("template_id", T.StringType()),
    T.StructField("answers", T.ArrayType(ANSWER)),
    T.StructField("submitted_at", T.TimestampType()),
])

RESULT_ANSWER = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.LongType()),
])

RESULT_STATISTIC = T.StructType([
    T.StructField("questionId", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("answers", T.ArrayType(RESULT_ANSWER)),
])

SURVEY_RESULT = T.StructType([
    T.StructField("templateId", T.StringType()),
    T.StructField("totalNumber", T.StringType()),
    T.StructField("statistics", T.ArrayType(RESULT_STATISTIC)),
])

TABLES = {
    "log_records": LOG,
    "wire_records": WIRE,
    "offset_commits": OFFSET_COMMITS,
    "db_users": USERS,
    "db_users_bak": USERS,
    "user_updates": USER_UPDATES,
    "template_registry": TEMPLATE_REGISTRY,
    "template_files": TEMPLATE_FILES,
    "survey_responses": SURVEY_RESPONSES,
}
