"""Languages of the parts of a text, and of the text as a whole.

A model of letter sequences is learned from labelled documents. A text is then read word by
word: the script of a word narrows the languages it can be in, each candidate scores it by
its letter sequences, and a Viterbi pass over the words picks the best labelling, where
every change of language costs ``SWITCH_COST``. Neighbouring words of one label are a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logloom.session import ship_package

#: Labelled documents that the model is fitted on, about; more are thinned out evenly.
TRAINING_DOCUMENTS = 20_000
#: Log-likelihood that a change of language must gain.
SWITCH_COST = 12.0
#: Table size for the letter sequences of one length, and the lengths' number: one to three
#: letters, and word ends.
BUCKETS, KINDS = 1 << 16, 4
#: Share of a language's letters that makes a script one of its own.
SCRIPT_SHARE = 0.01
#: Characters that one numpy pass takes together; a longer text is a pass of its own.
PASS_CHARS = 1 << 20
UNDETERMINED = "und"

#: First code points of Unicode ranges, each up to the next, and their scripts.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF00, "Latin"),
    (0xFF66, "Kana"), (0x10000, "Other"), (0x20000, "Han"), (0x30000, "Other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  #: log-probabilities by letter sequence and language
    scripts: np.ndarray  #: whether a language uses a script, by script and language


class Words(NamedTuple):
    """The words (runs of letters) of several texts."""
    texts: np.ndarray  #: where each text's words begin
    begin: np.ndarray  #: first character of each word, counted over all texts
    end: np.ndarray
    buckets: list[np.ndarray]  #: for each kind of letter sequence, one bucket per letter
    script: np.ndarray


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: the lower-case letter or 0, the script."""
    points = range(0x110000)
    lower = np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in points), np.uint32, len(points))
    starts = [s for s, _ in SCRIPT_RANGES]
    script = np.array([SCRIPTS.index(n) for _, n in SCRIPT_RANGES], np.uint8)
    return lower, script[np.searchsorted(starts, np.arange(len(points)), side="right") - 1]


def _words(texts: list[str]) -> Words:
    lower, script = _letters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.zeros(len(points) + 3, np.uint32)  # two places before and one after
    letter[2:-1] = lower[points]
    now, before, earlier, after = letter[2:-1], letter[1:-2], letter[:-3], letter[3:]
    earlier = np.where(before > 0, earlier, 0)
    at = np.flatnonzero(now)
    now, before, earlier, after = now[at], before[at], earlier[at], after[at]
    one = now * np.uint32(0x9E3779B1)
    two = (one ^ (before + np.uint32(1))) * np.uint32(0x85EBCA6B)
    three = (two ^ (earlier + np.uint32(1))) * np.uint32(0xC2B2AE35)
    ends = np.where(after == 0, (two ^ np.uint32(0x5BD1E995)) * np.uint32(0x27D4EB2F), two)
    begin_at, end_at = np.flatnonzero(before == 0), np.flatnonzero(after == 0) + 1
    begin, end = at[begin_at], at[end_at - 1] + 1
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    buckets = [(x >> np.uint32(16)).astype(np.int64) + k * BUCKETS for k, x in enumerate((one, two, three, ends))]
    return Words(np.searchsorted(begin, starts), begin, end, [begin_at, *buckets], script[points[begin]].astype(np.int64))


def _passes(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > PASS_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences and scripts of labelled texts: one row per language and bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros(KINDS * BUCKETS + len(SCRIPTS), np.int64))
            for some in _passes(texts):
                words = _words(some)
                for buckets in words.buckets[1:]:
                    total += np.bincount(buckets, minlength=len(total))
                total += np.bincount(words.script + KINDS * BUCKETS, minlength=len(total))
    for language, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(total[seen])], names=["lang", "bucket", "n"])


def learn(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on rows with ``doc_id``, ``text`` and ``lang``; rows without text or label are ignored.

    Of more than ``training_documents`` rows, an even share is taken by a hash of the id.
    What reaches the driver is one count per language and bucket.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.filter("text is not null and lang is not null")
    share = min(1.0, training_documents / max(1, labelled.count()))
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = drawn.select("text", "lang").mapInArrow(_count_batches, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((KINDS * BUCKETS + len(SCRIPTS), len(languages)))
    counts[rows["bucket"].to_numpy(int), np.searchsorted(languages, rows["lang"]) if len(rows) else []] = rows["n"]
    scripts = counts[KINDS * BUCKETS:]
    grams = counts[:KINDS * BUCKETS].reshape(KINDS, BUCKETS, len(languages)) + 0.1
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).reshape(KINDS * BUCKETS, len(languages)) / KINDS
    return Model(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def _best_path(scores: np.ndarray, begins: np.ndarray, switch_cost: float) -> np.ndarray:
    """The language of every word; texts advance side by side, one word at a time."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = begins[:-1][order], lengths[order]
    label = np.zeros(len(scores), np.int64)
    if not len(scores):
        return label
    steps = int(lengths[0])
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with more than so many words
    value = np.zeros((len(first), scores.shape[1]))
    value[:active[0]] = scores[first[:active[0]]]
    stays = np.ones(scores.shape, bool)  # whether the best way into a word's label keeps the label
    source = np.zeros(len(scores), np.int64)  # else it comes from this label of the word before
    for t in range(1, steps):
        n = active[t]
        rows, now = first[:n] + t, value[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - switch_cost
        stays[rows] = now >= switched
        source[rows] = top
        value[:n] = np.maximum(now, switched) + scores[rows]
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        rows = first[:n] + t
        label[rows] = state[:n]
        state[:n] = np.where(stays[rows, state[:n]], state[:n], source[rows])
    return label


def _labels(words: Words, model: Model, switch_cost: float) -> np.ndarray:
    """The index of every word's language."""
    starts, *kinds = words.buckets
    scores = np.zeros((len(words.begin), len(model.languages)))
    if len(starts):
        letters = model.scores[kinds[0]]
        for buckets in kinds[1:]:
            letters += model.scores[buckets]
        scores = np.add.reduceat(letters, starts, axis=0)
    able = model.scripts[words.script]
    able |= ~able.any(axis=1)[:, None]  # a script that no language uses decides nothing
    return _best_path(np.where(able, scores, -1e4), words.texts, switch_cost)


def label_spans(documents: DataFrame, model: Model, switch_cost: float = SWITCH_COST) -> DataFrame:
    """The language of every text and the spans it changes in.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored, and whole texts are
    read. Returns per row ``doc_id``, ``lang_pred`` (the language with most letters), ``score``
    (its share of the letters, 0 to 1) and ``spans``, an array of ``(begin, end, lang)`` in
    characters, from the first letter of a span to its last. A text that is null or has no
    letter gets ``und``, score 0 and no spans; so does every text if the model has no language.
    Ties go to the language that sorts first.
    """
    ship_package(documents.sparkSession)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for texts in _passes(part.column(1).fill_null("").to_pylist()):
                words = _words(texts)
                if not model.languages:
                    found += [(UNDETERMINED, 0.0, [])] * len(texts)
                    continue
                label = _labels(words, model, switch_cost)
                size = words.end - words.begin
                offset = 0
                for i, text in enumerate(texts):
                    a, b = words.texts[i], words.texts[i + 1]
                    if a == b:
                        found.append((UNDETERMINED, 0.0, []))
                    else:
                        letters = np.bincount(label[a:b], size[a:b], len(model.languages))
                        best = int(letters.argmax())
                        cuts = a + np.concatenate([[0], np.flatnonzero(np.diff(label[a:b])) + 1, [b - a]])
                        spans = [{"begin": int(words.begin[x]) - offset, "end": int(words.end[y - 1]) - offset,
                                  "lang": model.languages[label[x]]} for x, y in zip(cuts[:-1], cuts[1:])]
                        found.append((model.languages[best], float(letters[best] / letters.sum()), spans))
                    offset += len(text) + 1
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(
                    pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))],
                names=["doc_id", "lang_pred", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, lang_pred string, score double, spans array<struct<begin: long, end: long, lang: string>>")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of ``folds``, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0
