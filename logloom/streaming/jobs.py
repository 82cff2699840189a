"""Structured Streaming jobs over a stored log, its wire changelog, the users feed and responses.

Every ``start_*`` function takes a streaming DataFrame read with an explicit schema,
an output folder and a checkpoint folder, and returns the started query (``availableNow``
by default: drain what is there, then stop; starting again with the same checkpoint
resumes where it stopped). The matching ``read_*`` function reads the job's output
back as its final table.

State lives in the checkpoint (the RocksDB state store when configured): a bit per seen
offset for dedup, one ``max_by`` buffer per key for folds, one counter per word for counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logloom import schemas
from logloom.functions import codecs, formatting, routing
from logloom.functions.text import explode_tokens
from logloom.operators import changelog, offsets, records, surveys, users
from logloom.operators.numbering import offset_block
from logloom.sources import log as logsrc
from logloom.streaming.batches import append_with_offsets, read_batches, read_rows, write_batch, write_rows

TEXT_TOPIC = "stream-in"
KEYED_TOPIC = "test"
CHANGELOG_TOPIC = "stream-out"
ORDER = ["ts", "partition", "offset"]
#: Running counts of one word that are written out together.
RANGE_PIECE = 10_000


def _writer(df: DataFrame, checkpoint: str, mode: str, available_now: bool = True):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# ---------------------------------------------------------------- word counts

CHANGED_COUNTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("offset", T.LongType())])


def start_word_count(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word count; each batch appends the words whose count changed to the
    changelog topic ``out/log`` with gap-free offsets per partition (the words' hash
    partition), as UTF-8 keys and 8-byte big-endian counts."""
    recs = logsrc.dedupe_records(logsrc.subscribe(log, [TEXT_TOPIC]).select("topic", "partition", "offset", "value"))
    counts = explode_tokens(recs, keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.lit(CHANGELOG_TOPIC).alias("topic"),
                               routing.hash_partition(F.col("word"), 2).alias("partition"),
                               codecs.encode_utf8(F.col("word")).alias("key"),
                               codecs.encode_long(F.col("cnt")).alias("value")).persist()
        try:  # numbering reads the batch twice; counting it again would touch the state twice
            append_with_offsets(changed, out, batch_id, ["key"])
        finally:
            changed.unpersist()

    return _writer(counts, checkpoint, "update", available_now).foreachBatch(emit).start()


def read_changelog(spark: SparkSession, out: str) -> DataFrame:
    """The changelog topic as wire records: UTF-8 word keys, 8-byte big-endian counts."""
    return read_batches(spark, f"{out}/log", CHANGED_COUNTS).select("topic", "partition", "offset", "key", "value")


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    """Current count per word, folded from the changelog: a word's latest record by offset."""
    wire = read_changelog(spark, out)
    decoded = wire.select(codecs.decode_utf8(F.col("key")).alias("word"),
                          codecs.decode_long(F.col("value")).alias("cnt"), "partition", "offset")
    return changelog.latest_by_key(decoded, "word", ["partition", "offset"], values=["cnt"], delete_when_null="cnt")


def start_token_echo(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append-only 'key:word' line per token; the file sink is the printed output."""
    recs = logsrc.dedupe_records(logsrc.subscribe(log, [TEXT_TOPIC]).select(
        "topic", "partition", "offset", "key", "value"))
    toks = explode_tokens(recs, keep=["topic", "partition", "offset", "key"])
    lines = toks.select("topic", "partition", "offset", "pos",
                        formatting.pair_line(F.col("key"), F.col("word")).alias("line"))
    return _writer(lines, checkpoint, "append", available_now).format("parquet").start(out)


RUNNING_OUT = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


def next_counts(words: DataFrame, totals: DataFrame) -> DataFrame:
    """``(word, first, last)``: the running counts that a batch's words go through, after the ``totals`` so far."""
    new = words.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce("cnt", F.lit(0))
    return new.join(totals, "word", "left").select(
        "word", (before + 1).alias("first"), (before + F.col("_n")).alias("last"))


def count_steps(ranges: DataFrame) -> DataFrame:
    """``(word, cnt)`` for every count in the ranges, in pieces that any task can take."""
    pieces = ranges.select("word", "last", F.explode(F.sequence("first", "last", F.lit(RANGE_PIECE))).alias("first")) \
        .repartition("word", "first")
    return pieces.select("word", F.explode(F.sequence(
        "first", F.least("last", F.col("first") + (RANGE_PIECE - 1)))).alias("cnt"))


def start_running_counts(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append-only (word, 1), (word, 2), ... as occurrences arrive, in ``out/steps``.

    A batch's words are counted before they move, continue the totals in ``out/totals``, and
    are written out as ranges of counts, so a frequent word needs no more memory than a rare one.
    """
    recs = logsrc.dedupe_records(logsrc.subscribe(log, [TEXT_TOPIC]).select("topic", "partition", "offset", "value"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        totals = read_rows(batch.sparkSession, f"{out}/totals", RUNNING_OUT, ["word"], before=batch_id)
        ranges = next_counts(explode_tokens(batch, keep=[]), totals).persist()
        try:  # reading the batch again would touch the state of the stream twice
            write_batch(count_steps(ranges), f"{out}/steps", batch_id)
            write_rows(ranges.select("word", F.col("last").alias("cnt")), f"{out}/totals", batch_id, ["word"])
        finally:
            ranges.unpersist()

    return _writer(recs, checkpoint, "append", available_now).foreachBatch(emit).start()


def read_running_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/steps", RUNNING_OUT).drop("batch")


# ---------------------------------------------------------------- log records

def start_dedup(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append-only log without replayed copies; seen offsets are kept in state."""
    return _writer(logsrc.dedupe_records(log), checkpoint, "append", available_now).format("parquet").start(out)


def start_drain(log: DataFrame, out: str, checkpoint: str, topic: str = KEYED_TOPIC,
                available_now: bool = True) -> StreamingQuery:
    """Consume a topic's backlog in bounded steps (the source's per-trigger limit), exactly once."""
    recs = logsrc.dedupe_records(logsrc.record_columns(logsrc.subscribe(log, [topic])))
    return _writer(recs, checkpoint, "append", available_now).format("parquet").start(out)


LATEST_OUT = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())])


def start_latest_by_key(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Compacted table of the keyed topic: per batch, the keys whose latest record changed."""
    keyed = logsrc.subscribe(log, [KEYED_TOPIC]).where(F.col("key").isNotNull())
    latest = keyed.groupBy("key").agg(F.max_by(F.struct("value", *ORDER), F.struct(*ORDER)).alias("l"))
    changed = latest.select("key", "l.value", "l.ts", "l.partition", "l.offset")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, out, batch_id, ["key"])

    return _writer(changed, checkpoint, "update", available_now).foreachBatch(emit).start()


def read_latest_by_key(spark: SparkSession, out: str) -> DataFrame:
    """The current table: keys whose latest value is null are deleted."""
    return read_rows(spark, out, LATEST_OUT, ["key"]).where(F.col("value").isNotNull()).select("key", "value")


FOLD_OUT = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())])


def start_changelog_fold(wire: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Current word counts from the encoded changelog, plus a report of skipped records.

    Returns the fold query and the skipped-records query (two checkpoints under ``checkpoint``).
    """
    topic = wire.where(F.col("topic") == CHANGELOG_TOPIC)
    kept, skipped = changelog.changelog_records(topic)
    latest = kept.groupBy("word").agg(F.max_by(F.struct("cnt", *ORDER), F.struct(*ORDER)).alias("l"))
    changed = latest.select("word", "l.cnt", "l.ts", "l.partition", "l.offset")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, f"{out}/table", batch_id, ["word"])

    fold = _writer(changed, f"{checkpoint}/fold", "update", available_now).foreachBatch(emit).start()
    report = (_writer(skipped, f"{checkpoint}/skipped", "append", available_now)
              .format("parquet").start(f"{out}/skipped"))
    return fold, report


def read_changelog_fold(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: words whose latest count is null are deleted."""
    return read_rows(spark, f"{out}/table", FOLD_OUT, ["word"]).where(F.col("cnt").isNotNull()).select("word", "cnt")


DECODED_OUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value_text", T.StringType()), T.StructField("value_long", T.LongType())])


def start_decode_quarantine(wire: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode records as they arrive; good ones to ``out/good``, malformed ones with raw bytes to ``out/quarantine``."""
    is_long = F.col("topic") == CHANGELOG_TOPIC
    rows = wire.select(
        "topic", "partition", "offset",
        codecs.decode_utf8(F.col("key")).alias("key"),
        F.when(~is_long, codecs.decode_utf8(F.col("value"))).alias("value_text"),
        F.when(is_long, codecs.decode_long(F.col("value"))).alias("value_long"),
        (codecs.utf8_malformed(F.col("key"))
         | F.when(is_long, codecs.long_malformed(F.col("value"))).otherwise(codecs.utf8_malformed(F.col("value"))))
        .alias("malformed"),
        F.col("key").alias("raw_key"), F.col("value").alias("raw_value"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(~F.col("malformed")).select(*DECODED_OUT.fieldNames()), f"{out}/good", batch_id)
            write_batch(batch.where("malformed").select("topic", "partition", "offset", "raw_key", "raw_value"),
                        f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _writer(rows, checkpoint, "append", available_now).foreachBatch(emit).start()


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/good", DECODED_OUT).drop("batch")


APPENDED_OUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType())])


def start_log_append(log: DataFrame, out: str, checkpoint: str, target_topic: str = "test-routed",
                     available_now: bool = True) -> StreamingQuery:
    """Route incoming keyed records by key suffix and append them to a new topic.

    Each batch continues every target partition from the end left by the committed
    batches before it, so a replayed batch gets the same offsets and no gaps appear.
    After its records, a batch writes its partitions' new ends to ``out/ends`` (a few
    rows), so the next batch never rescans the appended log. Unroutable records go to
    ``out/quarantine``; the log is ``out/log``.
    """
    recs = logsrc.dedupe_records(logsrc.record_columns(logsrc.subscribe(log, [KEYED_TOPIC])))
    routed = routing.route_by_key_suffix(recs, on_error="flag")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where("error").withColumn("reason", F.lit("unroutable key")),
                        f"{out}/quarantine", batch_id)
            good = (batch.where(~F.col("error"))
                    .select(F.lit(target_topic).alias("topic"), F.col("routed").alias("partition"),
                            "key", "value", F.col("partition").alias("source_partition"),
                            F.col("offset").alias("source_offset")))
            append_with_offsets(good, out, batch_id, ["source_partition", "source_offset"],
                                {"_sp": F.col("source_partition"), "_blk": offset_block(F.col("source_offset"))})
        finally:
            batch.unpersist()

    return _writer(routed, checkpoint, "append", available_now).foreachBatch(emit).start()


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/log", APPENDED_OUT).drop("batch")


HANDLED_OUT = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("previous_offset", T.LongType())])


def start_ordered_handler(log: DataFrame, out: str, checkpoint: str, group_id: str = "ordered-handler",
                          available_now: bool = True) -> StreamingQuery:
    """Order-dependent handler: every record of a partition with the offset just before it.

    Records may arrive in any order. A batch writes its own records and, corrected, the
    stored ones that now follow one of them; :func:`read_handled` keeps each record's
    largest predecessor. The partitions' positions are written last and never move back.
    """
    recs = logsrc.dedupe_records(logsrc.subscribe(log, [KEYED_TOPIC]).select("topic", "partition", "offset"))
    part = ["topic", "partition"]

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # of the stored records, those after the batch's first one matter, and the last one before it
            stored = (read_batches(batch.sparkSession, f"{out}/handled", HANDLED_OUT, before=batch_id)
                      .join(batch.groupBy(*part).agg(F.min("offset").alias("_first")), part))
            after = stored.where(F.col("offset") > F.col("_first")).select(*part, "offset").distinct()
            before = stored.where(F.col("offset") < F.col("_first")).groupBy(*part).agg(F.max("offset").alias("offset"))
            rows = (batch.withColumn("fresh", F.lit(True))
                    .unionByName(after.unionByName(before).withColumn("fresh", F.lit(False))))
            handled = (records.with_previous(rows, ["fresh"]).where(F.col("fresh") | F.col("previous.fresh"))
                       .select(*part, "offset", F.col("previous.offset").alias("previous_offset")))
            write_batch(handled, f"{out}/handled", batch_id)
            positions = rows.groupBy(*part).agg((F.max("offset") + 1).alias("next_offset"))
            write_batch(positions.select(F.lit(group_id).alias("group_id"), *part, "next_offset"),
                        f"{out}/positions", batch_id)
        finally:
            batch.unpersist()

    return _writer(recs, checkpoint, "append", available_now).foreachBatch(emit).start()


def start_consumer(log: DataFrame, handler: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                   group_id: str, start: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Consume a log as a group: store each new record's output once, then commit the positions.

    ``start`` holds the group's positions (topic, partition, next_offset) before the stream's
    first run; records before them are skipped, and it must stay the same over restarts. Each
    batch writes what ``handler`` (records -> DataFrame with topic, partition and offset) makes of
    its records to ``out/handled`` and only then commits the largest stored offset + 1 of each
    partition; a batch that fails commits nothing. The checkpoint holds the input progress, so a
    stopped consumer resumes after the last finished batch. Positions never move back, in
    whatever order records arrive.
    """
    recs = logsrc.dedupe_records(log if start is None else offsets.unread(log, start).select(*log.columns))

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        handled = handler(batch)
        write_batch(handled, f"{out}/handled", batch_id)
        done = read_batches(spark, f"{out}/handled", handled.schema, batch_id + 1, after=batch_id - 1)
        stored = read_rows(spark, f"{out}/positions", POSITIONS_OUT, offsets.POSITION_KEY, before=batch_id)
        moved = offsets.next_offsets(done, group_id).unionByName(stored) \
            .groupBy(*offsets.POSITION_KEY).agg(F.max("next_offset").alias("next_offset"))
        write_rows(moved, f"{out}/positions", batch_id, offsets.POSITION_KEY)

    return _writer(recs, checkpoint, "append", available_now).foreachBatch(emit).start()


POSITIONS_OUT = schemas.POSITIONS


def read_positions(spark: SparkSession, out: str) -> DataFrame:
    """The consumer's committed positions."""
    return read_rows(spark, f"{out}/positions", POSITIONS_OUT, offsets.POSITION_KEY)


def read_handled(spark: SparkSession, out: str) -> DataFrame:
    """Handled records with their final predecessors, whatever the order of arrival."""
    return (read_batches(spark, f"{out}/handled", HANDLED_OUT).groupBy("topic", "partition", "offset")
            .agg(F.max("previous_offset").alias("previous_offset")))


KEY_COUNT_OUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("cnt", T.LongType())])


def start_key_count(log: DataFrame, selector: Column, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Live count of records by a key derived from their key and value.

    Records whose derived key is null are not counted. Each batch writes the counts that changed.
    """
    recs = records.rekey(logsrc.dedupe_records(logsrc.record_columns(log)), selector)
    counts = recs.groupBy(F.col("key").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("cnt"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, out, batch_id, ["key"])

    return _writer(counts, checkpoint, "update", available_now).foreachBatch(emit).start()


def read_key_count(spark: SparkSession, out: str) -> DataFrame:
    return read_rows(spark, out, KEY_COUNT_OUT, ["key"])


# ---------------------------------------------------------------- users and surveys

USER_CHANGE_OUT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("deleted", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("update_id", T.LongType())])


def start_user_upsert(changes: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Fold the users change feed per id as it arrives; each batch writes the ids whose
    latest change moved, with the change order, so late changes never win.

    Returns the fold query and the query writing rejected changes.
    """
    accepted, rejected = users.valid_changes(changes)
    latest = users.latest_changes(accepted)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, f"{out}/changes", batch_id, ["id"])

    fold = _writer(latest, f"{checkpoint}/fold", "update", available_now).foreachBatch(emit).start()
    rej = _writer(rejected, f"{checkpoint}/rejected", "append", available_now).format("parquet").start(f"{out}/rejected")
    return fold, rej


def read_user_upsert(spark: SparkSession, replica: DataFrame, out: str) -> DataFrame:
    """The replica with every emitted change applied in change order."""
    changes = read_rows(spark, f"{out}/changes", USER_CHANGE_OUT, ["id"])
    return users.current_rows(users.upsert(replica, changes))


TALLY_OUT = T.StructType([
    T.StructField("template_id", T.StringType()), T.StructField("question_id", T.StringType()),
    T.StructField("option_value", T.StringType()), T.StructField("votes", T.LongType())])


def start_survey_tally(responses: DataFrame, options: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Vote counts kept current as responses arrive; each batch writes the counts that changed.

    Resubmitted responses are dropped by response id in state, even across batches; the
    option list is the static side of a stream-static join.
    """
    opts = options.select(*surveys.OPTION_KEY).distinct()
    fresh = responses.dropDuplicates(["response_id"])
    answers = fresh.select("response_id", "template_id", F.explode(F.array_distinct("answers")).alias("a")) \
        .select("response_id", "template_id", F.col("a.question_id").alias("question_id"),
                F.col("a.answer").alias("option_value"))
    counts = answers.join(opts, surveys.OPTION_KEY).groupBy(*surveys.OPTION_KEY).agg(F.count(F.lit(1)).alias("votes"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_rows(batch, out, batch_id, surveys.OPTION_KEY)

    return _writer(counts, checkpoint, "update", available_now).foreachBatch(emit).start()


def read_survey_tally(spark: SparkSession, options: DataFrame, out: str) -> DataFrame:
    latest = read_rows(spark, out, TALLY_OUT, surveys.OPTION_KEY)
    return (options.select(*surveys.OPTION_KEY).distinct().join(latest, surveys.OPTION_KEY, "left")
            .select(*surveys.OPTION_KEY, F.coalesce("votes", F.lit(0)).cast("long").alias("votes")))
