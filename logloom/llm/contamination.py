"""Benchmark items that leaked into training documents.

Test items are indexed by BM25. Every document is cut into overlapping passages of words and
each passage is a query for all items that score at least ``MIN_SCORE`` of what the item's
own text would. Scores are bounded first: a passage whose words cannot reach any item even at
each word's highest weight is passed over, then the blocks of items that it cannot reach, and
only what is left is scored. Items found this way are verified on the whole document: both
the item's question and its answer (its end) must overlap with it.

Scripts that put no spaces between words are read as pairs of neighbouring characters, each
pair a word. Items with too few words for BM25 are looked for as exact phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from logloom.llm.near_duplicates import shingle_set
from logloom.llm.words import text_batches, text_passes, word_hashes
from logloom.session import ship_package

#: Words in a query passage, and between the beginnings of two; longer items are indexed in
#: parts of ``PASSAGE_STEP`` words, so that one passage always holds a whole part.
PASSAGE_WORDS, PASSAGE_STEP = 128, 64
#: Share of an item's own score that a passage must reach.
MIN_SCORE = 0.4
#: Shares of the question's five-word shingles and of the answer's words that a document must hold.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.5, 0.5
#: Words that make an answer; shorter last sentences take the ones before along.
ANSWER_WORDS = 5
#: Items with fewer words are looked for as exact phrases; fewer words make no question of their own.
MIN_ITEM_WORDS = 8
#: Items that one index holds; more are searched for one index after another.
INDEX_ITEMS = 20_000
#: Item parts that share an upper bound.
BLOCK_PARTS = 32
#: BM25's term saturation and length normalisation.
K1, B = 1.2, 0.75
#: Characters of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, Kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff" \
           "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"

_UNSPACED_RUN = re.compile(f"[{UNSPACED}]+")
_PHRASE_WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]")


class Index(NamedTuple):
    terms: np.ndarray  #: sorted word hashes
    highest: np.ndarray  #: each term's highest weight in any part
    begins: np.ndarray  #: where each term's postings begin
    parts: np.ndarray
    weights: np.ndarray  #: as shares of what the part needs, so that 1 is enough
    block_begins: np.ndarray  #: the same by block, with the highest weight in the block
    blocks: np.ndarray
    block_weights: np.ndarray
    item_of_part: np.ndarray
    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    phrases: dict[tuple[str, ...], list[int]]  #: short items by their words
    lengths: dict[str, list[int]]  #: numbers of words of the phrases that begin with a word


def _spaced(text: str) -> str:
    """``text`` with runs of unspaced script as overlapping pairs of characters."""
    return _UNSPACED_RUN.sub(lambda m: f" {' '.join(map(''.join, zip(m[0], m[0][1:]))) or m[0]} ", text)


def _spaced_column(texts: pa.Array) -> pa.Array:
    unspaced = pc.match_substring_regex(texts, f"[{UNSPACED}]")
    if not pc.any(unspaced).as_py():
        return texts
    return pa.array([_spaced(t) if u else t for t, u in zip(texts.to_pylist(), unspaced.to_pylist())], texts.type)


def _phrase(text: str) -> tuple[str, ...]:
    """The words and signs of a short item, without signs around them if it has words."""
    words = _PHRASE_WORD.findall(text.lower())
    spoken = [i for i, w in enumerate(words) if w[0].isalnum() or _UNSPACED_RUN.match(w)]
    return tuple(words[spoken[0]:spoken[-1] + 1] if spoken else words)


def _phrases_in(index: Index, text: str) -> list[dict]:
    """Short items whose words stand in ``text`` one after another."""
    words = _PHRASE_WORD.findall(text.lower())
    found = {item for i, word in enumerate(words) if word in index.lengths for n in index.lengths[word]
             for item in index.phrases.get(tuple(words[i:i + n]), ())}
    return [{"item_id": i, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0} for i in sorted(found)]


def _hashes(texts: list[str]) -> list[np.ndarray]:
    found, column = [], pa.array(texts, pa.string())
    for start, stop in text_passes(column):
        words, begins = word_hashes(column, start, stop)
        found += [words[begins[i]:begins[i + 1]] for i in range(stop - start)]
    return found


def _split_answer(text: str) -> tuple[str, str]:
    """The question, and the answer: the last sentences with ``ANSWER_WORDS`` words together.

    A text whose sentences are all needed for that, or that leaves too short a question, is
    all question.
    """
    sentences = re.split(r"(?<=[.?!。？！])\s+", text.strip())
    for i in range(len(sentences) - 1, 0, -1):
        answer = " ".join(sentences[i:])
        if len(answer.split()) >= ANSWER_WORDS:
            question = " ".join(sentences[:i])
            return (question, answer) if len(question.split()) >= MIN_ITEM_WORDS else (text, "")
    return text, ""


def build_index(items: list[tuple[int, str]]) -> Index:
    """An index of ``(item_id, text)`` rows; null and blank texts are left out."""
    whole = [text or "" for _, text in items]
    items = [(i, _spaced(text or "")) for i, text in items]
    words = _hashes([text for _, text in items])
    chosen = [i for i, w in enumerate(words) if len(w) >= MIN_ITEM_WORDS]
    phrases: dict[tuple[str, ...], list[int]] = {}
    phrase_lengths: dict[str, set[int]] = {}
    for (item, _), text, held in zip(items, whole, words):
        if len(held) < MIN_ITEM_WORDS and (phrase := _phrase(text)):
            phrases.setdefault(phrase, []).append(item)
            phrase_lengths.setdefault(phrase[0], set()).add(len(phrase))
    parts, item_of_part = [], []
    for n, i in enumerate(chosen):
        pieces = np.array_split(words[i], -(-len(words[i]) // PASSAGE_STEP))
        parts += pieces
        item_of_part += [n] * len(pieces)
    lengths = np.array([len(p) for p in parts])
    owner = np.repeat(np.arange(len(parts)), lengths) if parts else np.zeros(0, int)
    flat = np.concatenate([*parts, np.zeros(0, np.uint64)]).astype(np.uint64)
    terms, term = np.unique(flat, return_inverse=True)
    pair, count = np.unique(term * max(1, len(parts)) + owner, return_counts=True)
    term, part = np.divmod(pair, max(1, len(parts)))
    holding = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (len(parts) - holding + 0.5) / (holding + 0.5))
    weights = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[part] / max(1, lengths.mean() if len(lengths) else 1)))
    weights /= MIN_SCORE * np.bincount(part, weights, len(parts))[part] if len(parts) else 1
    begins = np.searchsorted(term, np.arange(len(terms) + 1))
    n_blocks = -(-len(parts) // BLOCK_PARTS) or 1
    block_pair, place = np.unique(term * n_blocks + part // BLOCK_PARTS, return_inverse=True)
    block_weights = np.zeros(len(block_pair))
    np.maximum.at(block_weights, place, weights)
    block_term, blocks = np.divmod(block_pair, n_blocks)
    highest = np.zeros(len(terms) + 1)
    np.maximum.at(highest, term, weights)
    halves = [_split_answer(items[i][1]) for i in chosen]
    return Index(terms, highest, begins, part, weights, np.searchsorted(block_term, np.arange(len(terms) + 1)), blocks,
                 block_weights, np.array(item_of_part, int), [items[i][0] for i in chosen],
                 [shingle_set(w) for w in _hashes([q for q, _ in halves])],
                 [np.unique(w) for w in _hashes([a for _, a in halves])], phrases, {w: sorted(n) for w, n in phrase_lengths.items()})


def _gather(begins: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of the postings of ``terms``."""
    sizes = begins[terms + 1] - begins[terms]
    return np.arange(sizes.sum()) + np.repeat(begins[terms] - np.cumsum(sizes) + sizes, sizes)


def _reached(index: Index, terms: np.ndarray) -> dict[int, float]:
    """Parts that a passage with these distinct terms reaches, and by how much (1: just so)."""
    at = _gather(index.block_begins, terms)
    open_blocks = np.bincount(index.blocks[at], index.block_weights[at]) >= 1
    if not open_blocks.any():
        return {}
    at = _gather(index.begins, terms)
    block = index.parts[at] // BLOCK_PARTS
    at = at[open_blocks[np.minimum(block, len(open_blocks) - 1)] & (block < len(open_blocks))]
    scores = np.bincount(index.parts[at], index.weights[at])
    return {int(p): float(scores[p]) for p in np.flatnonzero(scores >= 1)}


def _overlap(wanted: np.ndarray, held: np.ndarray) -> float:
    return float(np.isin(wanted, held).mean()) if len(wanted) else 1.0


def _leaks(index: Index, words: np.ndarray, term: np.ndarray, sums: np.ndarray) -> list[dict]:
    """Items found in one document. ``sums``: running total of the words' highest weights."""
    starts = np.arange(0, max(1, len(words) - PASSAGE_WORDS + PASSAGE_STEP), PASSAGE_STEP)
    ends = np.minimum(starts + PASSAGE_WORDS, len(words))
    best: dict[int, float] = {}
    for k in np.flatnonzero(sums[ends] - sums[starts] >= 1 - 1e-6):
        distinct = np.unique(term[starts[k]:ends[k]])
        distinct = distinct[distinct < len(index.terms)]
        if index.highest[distinct].sum() >= 1:
            for part, score in _reached(index, distinct).items():
                item = int(index.item_of_part[part])
                best[item] = max(best.get(item, 0.0), score * MIN_SCORE)
    if not best:
        return []
    shingles = shingle_set(words)
    found = [{"item_id": index.ids[i], "score": score, "question_overlap": _overlap(index.questions[i], shingles),
              "answer_overlap": _overlap(index.answers[i], words)} for i, score in sorted(best.items())]
    return [x for x in found if x["question_overlap"] >= QUESTION_OVERLAP and x["answer_overlap"] >= ANSWER_OVERLAP]


_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                             ("answer_overlap", pa.float64())]))


def _search(documents: DataFrame, index: Index) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a table by the hash's upper bits finds most terms, or none, at once
        bits = max(16, int(len(index.terms) * 16).bit_length())
        known = np.zeros(1 << bits, bool)
        known[(index.terms >> np.uint64(64 - bits)).astype(np.int64)] = True
        for part in text_batches(parts):
            whole, found = part.column(1).fill_null(""), []
            texts = _spaced_column(whole)
            for start, stop in text_passes(texts):
                words, begins = word_hashes(texts, start, stop)
                term = np.full(len(words), len(index.terms))
                maybe = np.flatnonzero(known[(words >> np.uint64(64 - bits)).astype(np.int64)])
                place = np.searchsorted(index.terms, words[maybe])
                hit = index.terms[np.minimum(place, max(0, len(index.terms) - 1))] == words[maybe] if len(maybe) else place > 0
                term[maybe[hit]] = place[hit]
                sums = np.concatenate([[0.0], np.cumsum(index.highest[term])])
                found += [_leaks(index, words[a:b], term[a:b], sums[a:b + 1]) for a, b in zip(begins[:-1], begins[1:])]
            if index.phrases:
                found = [x + _phrases_in(index, text) for x, text in zip(found, whole.to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, _FOUND)], names=["doc_id", "leaks"])

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, leaks array<struct<item_id: long, score: double, question_overlap: double, "
                 "answer_overlap: double>>")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Test items found in each document.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns one row per document: ``doc_id`` and ``leaks``, an array of
    ``(item_id, score, question_overlap, answer_overlap)`` that is empty for a clean document
    and for a null or empty text. ``score`` is the best passage's share of the item's own
    score. Of repeated items each is reported. Items shorter than ``MIN_ITEM_WORDS`` words are
    found as exact phrases, whatever their case and spacing; null and blank ones are not
    looked for. A benchmark of more than ``INDEX_ITEMS`` items
    is searched for in slices, one pass over the documents each; document ids must then be unique.
    """
    ship_package(documents.sparkSession)
    slices = max(1, -(-benchmark.count() // INDEX_ITEMS))
    found = None
    for k in range(slices):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).select("item_id", "text")
        leaks = _search(documents, build_index(sorted((r.item_id, r.text or "") for r in items.collect())))
        found = leaks if found is None else found.union(leaks)
    return found if slices == 1 else found.groupBy("doc_id").agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
