"""Sampled segmentations of texts into subword pieces, without replacement.

All ways to spell a text with the pieces of a SentencePiece vocabulary form a lattice. The
``k`` segmentations returned are those with the highest Gumbel-perturbed log-probabilities,
which is sampling without replacement. They are found best first, without listing others:
the best of a set of segmentations is drawn from the lattice, what is left of the set is
divided by the first piece that differs, and each part gets the perturbed value of its own
best at once, from the part's total probability. The open part with the highest value
holds the next segmentation.

Pieces never reach over the beginning of a word, so the lattice is built once for each
distinct word of a pass, and numpy walks all words of a pass together. A task keeps the
lattices of the words that it saw first, most frequent ones among them, for its later passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from logloom.llm.words import mix, power_tables
from logloom.session import ship_package

#: Segmentations per text.
SAMPLES = 2
#: Characters that one numpy pass takes together; a longer text is a pass of its own.
PASS_CHARS = 1 << 19
#: Characters of distinct words whose lattices a task keeps, about 100 bytes each.
KEPT_CHARS = 1 << 20

_MARK = 0x2581  # stands for a space in pieces
_LITERAL_MARK = 0x110000  # the same character in a text, which only bytes can spell
_NOTHING = 1e-12  # a probability that rounding may leave where there is none
_PLACE_SHIFT = 43
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    hashes: np.ndarray  #: sorted hashes of the pieces
    ids: np.ndarray
    scores: np.ndarray  #: log-probabilities
    place: np.ndarray  #: by a hash's upper bits, where a piece with them is; -1 for none
    opens: np.ndarray  #: by the same bits, whether longer pieces may begin so
    longest: int
    bytes: np.ndarray  #: the ids of the 256 byte pieces
    spelling: list[bytes]  #: by id, the text that a piece stands for
    rare: float  #: score of a character that is spelled in bytes


class Lattice(NamedTuple):
    """Pieces by where they begin in the distinct words of a pass, longest first."""
    first: np.ndarray  #: by position, its first piece; one more at the end
    length: np.ndarray
    piece: np.ndarray  #: piece id, or minus the code point less one for a character in bytes
    log_share: np.ndarray  #: log-probability given the position
    up_to: np.ndarray  #: total probability of the position's pieces up to this one


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _running(codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + 1).astype(np.uint64) * power_tables(len(codes) + 1)[0][:len(codes)], out=total[1:])
    return total


def _between(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``begin`` to ``end``."""
    return (total[end] - total[begin]) * (power_tables(len(total))[1][begin] * _SPREAD)


def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model with byte pieces.

    A unigram model's scores are log-probabilities. A BPE model's are merge ranks (whole
    numbers); their probabilities are taken to fall as one over the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = [model.id_to_piece(i) for i in ids]
    mark = chr(_MARK)
    if any(mark in p.lstrip(mark) for p in pieces):
        raise ValueError("a piece reaches over the beginning of a word")
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log1p(scores.max() - scores + 1)
        scores -= np.log(np.exp(scores).sum())
    lengths = np.array([len(p) for p in pieces])
    end = np.cumsum(lengths)
    total = _running(_codes("".join(pieces)))
    hashes = _between(total, end - lengths, end)
    order = np.argsort(hashes)
    in_bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    spelling = [b""] * model.get_piece_size()
    for i, piece in [*zip(ids, (p.replace(mark, " ").encode() for p in pieces)), *zip(in_bytes, (bytes([b]) for b in range(256)))]:
        spelling[i] = piece
    place = np.full(1 << (64 - _PLACE_SHIFT), -1, np.int32)
    place[(hashes[order] >> np.uint64(_PLACE_SHIFT)).astype(np.int64)] = np.arange(len(order))
    opens = np.zeros(len(place), bool)
    for length in range(1, int(lengths.max())):
        begin = (end - lengths)[lengths > length]
        opens[(_between(total, begin, begin + length) >> np.uint64(_PLACE_SHIFT)).astype(np.int64)] = True
    return Vocabulary(hashes[order], np.array(ids, np.int32)[order], scores[order], place, opens, int(lengths.max()),
                      in_bytes, spelling, float(scores.min()) - 2)


def _lattice(codes: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """``codes`` are distinct words of ``sizes`` end to end."""
    total, n, longest = _running(codes), len(codes), vocabulary.longest
    left = (np.repeat(np.cumsum(sizes), sizes) - np.arange(n)).astype(np.int32)
    # by position and length, long pieces first: the piece's place in the vocabulary
    found = np.full((n, longest), -1, np.int32)
    begin = np.arange(n)
    inverse = power_tables(n + 1)[1][:n] * _SPREAD
    for length in range(1, min(longest, int(left.max()) if n else 0) + 1):
        hashes = (total[begin + length] - total[begin]) * inverse[begin]
        bucket = (hashes >> np.uint64(_PLACE_SHIFT)).astype(np.int64)
        place = vocabulary.place[bucket]
        maybe = np.flatnonzero(place >= 0)
        hashes, place, at = hashes[maybe], place[maybe], begin[maybe]
        begin = begin[vocabulary.opens[bucket] & (left[begin] > length)]
        other = np.flatnonzero(vocabulary.hashes[place] != hashes)  # the bucket's second piece, or none
        place[other] = np.minimum(np.searchsorted(vocabulary.hashes, hashes[other]), len(vocabulary.hashes) - 1)
        hit = np.flatnonzero(vocabulary.hashes[place] == hashes)
        found[at[hit], longest - length] = place[hit]
    lone = np.flatnonzero(found[:, -1] < 0)
    found[lone, -1] = len(vocabulary.ids)  # spelled in bytes
    edge = np.flatnonzero(found.reshape(-1) >= 0)
    choices = np.count_nonzero(found >= 0, axis=1)
    at = np.repeat(np.arange(n), choices)
    length = (at + 1) * longest - edge
    place = found.reshape(-1)[edge]
    score = np.append(vocabulary.scores, vocabulary.rare)[place]
    piece = np.append(vocabulary.ids, 0)[place]
    raw = np.flatnonzero(place == len(vocabulary.ids))
    piece[raw] = -codes[at[raw]] - 1
    first = np.zeros(n + 1, np.int64)
    np.cumsum(choices, out=first[1:])
    # total probability of all ways from a position to its word's end, last positions first
    beyond = np.zeros(n + 1)
    goal = np.where(length == left[at], n, at + length)  # what follows a word belongs to the next
    order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
    steps = np.searchsorted(left[order], np.arange(1, (int(left.max()) if n else 0) + 2))
    sizes = choices[order]
    opens = np.cumsum(sizes) - sizes
    ordered = np.arange(len(edge)) + np.repeat(first[order] - opens, sizes)
    ordered_score, ordered_goal = score[ordered], goal[ordered]
    for a, b in zip(steps[:-1], steps[1:]):
        here = slice(opens[a], opens[b - 1] + sizes[b - 1])
        value, cuts = ordered_score[here] + beyond[ordered_goal[here]], opens[a:b] - opens[a]
        top = np.maximum.reduceat(value, cuts)
        beyond[order[a:b]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes[a:b])), cuts))
    log_share = score + beyond[goal] - beyond[at]
    up_to, rank, more = np.exp(log_share), 1, np.flatnonzero(choices > 1)
    while len(more):  # summed up by position, so that the other words of a pass change nothing
        up_to[first[more] + rank] += up_to[first[more] + rank - 1]
        rank += 1
        more = more[choices[more] > rank]
    up_to[first[1:] - 1] = 2.0  # the last piece takes what rounding leaves
    return Lattice(first, length.astype(np.int16), piece, log_share, up_to)


class _Words:
    """The lattice of the present pass's words, behind those of the words that are kept."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # of the kept words
        self.chars = self.edges = 0  # kept
        self.lattice = _lattice(np.zeros(0, np.int64), np.zeros(0, np.int64), vocabulary)

    def find(self, hashes: np.ndarray, codes: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where each word lies in the lattice; the distinct words are those at ``begin`` in ``codes``."""
        near = np.searchsorted(self.hashes, hashes)
        kept = np.append(self.hashes, np.uint64(0))[near] == hashes
        kept &= near < len(self.hashes)
        places = np.append(self.places, 0)[near]
        new = np.flatnonzero(~kept)
        ends = np.cumsum(sizes[new])
        places[new] = self.chars + ends - sizes[new]
        source = np.arange(sizes[new].sum()) + np.repeat(begin[new] - (ends - sizes[new]), sizes[new])
        part = _lattice(codes[source], sizes[new], self.vocabulary)
        part = part._replace(first=part.first + self.edges)
        self.lattice = Lattice(*(self._behind(old, more, self.chars if name == "first" else self.edges)
                                 for name, old, more in zip(Lattice._fields, self.lattice, part)))
        if self.chars + len(source) <= KEPT_CHARS:
            self.chars, self.edges = self.chars + len(source), self.edges + len(part.piece)
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.places = merged[order], np.concatenate([self.places, places[new]])[order]
        return places

    @staticmethod
    def _behind(old: np.ndarray, more: np.ndarray, kept: int) -> np.ndarray:
        """``old`` with ``more`` after its first ``kept`` values, in place if there is room."""
        if len(old) < kept + len(more):
            old = np.concatenate([old[:kept], np.empty(len(more) + kept // 2, old.dtype)])
        old[kept:kept + len(more)] = more
        return old


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _walk(lattice: Lattice, place: np.ndarray, end: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw pieces from ``place`` to ``end`` for many words; the pieces in order, and their number per word."""
    owner, taken = np.arange(len(place)), []
    counts = np.zeros(len(place), np.int64)
    live = place < end
    owner, place, end, seed = owner[live], place[live], end[live], seed[live]
    while len(owner):
        draw = _uniform(seed + (end - place).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        edge = lattice.first[place]
        behind = np.flatnonzero(draw > lattice.up_to[edge])
        while len(behind):
            edge[behind] += 1
            behind = behind[draw[behind] > lattice.up_to[edge[behind]]]
        taken.append((owner, edge))
        counts[owner] += 1
        place = place + lattice.length[edge]
        live = place < end
        owner, place, end, seed = owner[live], place[live], end[live], seed[live]
    start = np.cumsum(counts) - counts
    edges = np.empty(counts.sum(), np.int64)
    for step, (who, edge) in enumerate(taken):
        edges[start[who] + step] = edge
    return edges, counts


class _Text:
    """The search of one text: segmentations so far and the open parts beside each."""

    def __init__(self, seed: int, word: np.ndarray):
        self.seed, self.words = seed, word
        self.edges: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []  # pieces per word
        self.value: list[np.ndarray] = []  # perturbed value of the best that first differs here
        self.barred: list[dict[int, list[int]]] = []  # further pieces already used at a place
        self.log_p: list[float] = []

    def add(self, lattice: Lattice, edges: np.ndarray, counts: np.ndarray, top: float, start: int, barred: list[int]) -> None:
        """A new segmentation with value ``top``; the rest of its set differs at ``start`` or later."""
        share = lattice.log_share[edges]
        up_to = np.cumsum(share)
        rest = -np.expm1(share[start:])
        if barred:
            rest[0] -= np.exp(lattice.log_share[barred]).sum()
        mass = up_to[start:] - share[start:] + np.log(np.maximum(rest, _NOTHING ** 2))
        n = len(self.edges)
        noise = _uniform(np.arange(start, len(edges), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                         + np.uint64((self.seed + 7919 * (n + 1)) & 0xFFFFFFFFFFFFFFFF))
        value = np.full(len(edges), -np.inf)
        value[start:] = mass - np.log(np.exp(np.minimum(mass - top, 700)) - np.log(noise))
        value[start:][rest <= _NOTHING] = -np.inf  # no other piece fits
        self.edges.append(edges)
        self.counts.append(counts)
        self.value.append(value)
        self.barred.append({start: barred} if barred else {})
        self.log_p.append(float(up_to[-1]))

    def best(self) -> tuple[float, int, int]:
        """The highest open value, the segmentation it branches from, and the piece where."""
        places = [int(v.argmax()) for v in self.value]
        return max(((float(v[t]), s, t) for s, (v, t) in enumerate(zip(self.value, places))), default=(-np.inf, 0, 0))


def _search(texts: list[str], seeds: np.ndarray, words: _Words, samples: int) -> list[list[dict]]:
    """The segmentations of each text, best perturbed value first."""
    codes = _codes("".join(" " + t for t in texts))
    codes = np.where(codes == _MARK, _LITERAL_MARK, np.where(codes == 32, _MARK, codes))
    text_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    space = codes == _MARK
    opens = space & ~np.concatenate([[False], space[:-1]])
    opens[text_at[:-1]] = True
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(codes))
    hashes, sample_of, word = np.unique(_between(_running(codes), begin, end), return_index=True, return_inverse=True)
    place = words.find(hashes, codes, begin[sample_of], (end - begin)[sample_of])[word]
    stop, lattice = place + end - begin, words.lattice
    words_of = np.searchsorted(begin, text_at)
    number = np.arange(len(begin)) - np.repeat(words_of[:-1], np.diff(words_of))
    seed = mix(np.repeat(seeds, np.diff(words_of)) + number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    edges, counts = _walk(lattice, place, stop, seed)
    piece_at = np.concatenate([[0], np.cumsum(counts)])
    search = []
    tops = -np.log(-np.log(_uniform(seeds ^ np.uint64(0x5851F42D4C957F2D))))
    for i, text in enumerate(texts):
        a, b = words_of[i], words_of[i + 1]
        one = _Text(int(seeds[i]), np.arange(a, b))
        if text:
            one.add(lattice, edges[piece_at[a]:piece_at[b]], counts[a:b], float(tops[i]), 0, [])
        search.append(one)
    for k in range(1, samples):
        todo, start, until, salt, branch = [], [], [], [], []
        draws = _uniform(seeds ^ np.uint64(k * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF))
        for one, draw in zip(search, draws):
            top, s, t = one.best()
            if top == -np.inf:
                continue
            used = [int(one.edges[s][t]), *one.barred[s].get(t, [])]
            ahead = np.cumsum(one.counts[s])
            w = int(np.searchsorted(ahead, t, side="right"))
            old = one.edges[s]
            at = int(place[one.words[w]] + lattice.length[old[ahead[w] - one.counts[s][w]:t]].sum())
            choices = [e for e in range(lattice.first[at], lattice.first[at + 1]) if e not in used]
            weight = np.cumsum(np.exp(lattice.log_share[choices]))
            new = choices[min(int(np.searchsorted(weight, draw * weight[-1])), len(choices) - 1)]
            one.value[s][t] = -np.inf
            rest = one.words[w:]
            begins = place[rest].copy()
            begins[0] = at + int(lattice.length[new])
            todo.append(one)
            start.append(begins)
            until.append(stop[rest])
            salt.append(seed[rest] + np.uint64(k))
            branch.append((top, s, t, w, new, used, t - int(ahead[w] - one.counts[s][w]) + 1))
        if not todo:
            break
        edges, counts = _walk(lattice, *(np.concatenate(x) for x in (start, until, salt)))
        piece_at = np.concatenate([[0], np.cumsum(counts)])
        a = 0
        for one, begins, (top, s, t, w, new, used, kept) in zip(todo, start, branch):
            b = a + len(begins)
            joined = np.concatenate([one.edges[s][:t], [new], edges[piece_at[a]:piece_at[b]]])
            number = np.concatenate([one.counts[s][:w], counts[a:b]])
            number[w] += kept
            one.add(lattice, joined, number, top, t, used)
            a = b
    return [_samples(one, lattice, words.vocabulary)
            or [{"pieces": np.zeros(0, np.int32), "log_probability": 0.0, "log_inclusion": 0.0}] for one in search]


def _spelled(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """``pieces`` with those for the bytes of each character that has none of its own."""
    raw = pieces < 0
    if not raw.any():
        return pieces
    codes = (-pieces[raw] - 1).astype(np.uint32)
    codes[codes == _LITERAL_MARK] = _MARK
    spelled = codes.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    sizes = np.ones(len(pieces), np.int64)
    sizes[raw] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    out = np.repeat(pieces, sizes)
    out[out < 0] = vocabulary.bytes[np.frombuffer(spelled, np.uint8)]
    return out


def _samples(one: _Text, lattice: Lattice, vocabulary: Vocabulary) -> list[dict]:
    found, bar = [], one.best()[0]  # the best value left out is the bar that a sample had to pass
    for edges, log_p in zip(one.edges, one.log_p):
        over = log_p - bar
        inclusion = 0.0 if over > 30 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))
        found.append({"pieces": _spelled(lattice.piece[edges], vocabulary).astype(np.int32),
                      "log_probability": log_p, "log_inclusion": inclusion})
    return found


def _texts(pieces: pa.ListArray, spelling: pa.Array) -> pa.Array:
    """What each list of piece ids spells."""
    ends = np.concatenate([[0], np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())]).astype(np.int32)
    spelled = pc.binary_join(pa.ListArray.from_arrays(ends, spelling.take(pieces.flatten())), b"")
    text = pc.binary_replace_slice(spelled, 0, 1, b"")  # without the space before the first word
    return pc.if_else(pieces.is_valid(), text.cast(pa.string()), None)


def sample_segmentations(documents: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES,
                         key: Column | None = None) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every whole text, one row each.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``key`` seeds a row's
    draws (the id by default), so a row gets the same result wherever and beside whatever it
    is processed. Returns ``doc_id``, ``sample`` (from 0, by falling perturbed value),
    ``pieces`` (ids; characters without a piece are spelled in bytes), ``log_probability`` and
    ``log_inclusion``, the log-probability that a sample of this size holds the segmentation, and
    ``decodes``, whether the pieces spell exactly the text again.
    A text with fewer segmentations has fewer rows. A null or empty text has one, without pieces.
    """
    ship_package(documents.sparkSession)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, words = pa.array(vocabulary.spelling, pa.binary()), _Words(vocabulary)
        for part in parts:
            texts = part.column(1).fill_null("")
            whole, texts = texts, texts.to_pylist()
            seeds = mix(part.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            start = 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= PASS_CHARS:
                    size += len(texts[stop])
                    stop += 1
                found = _search(texts[start:stop], seeds[start:stop], words, samples)
                owner = np.repeat(np.arange(start, stop), [len(x) for x in found])
                flat = [x for one in found for x in one]
                ends = np.concatenate([[0], np.cumsum([len(x["pieces"]) for x in flat])]).astype(np.int32)
                pieces, owner = pa.ListArray.from_arrays(ends, np.concatenate([x["pieces"] for x in flat])), pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), pa.array([s for one in found for s in range(len(one))], pa.int32()), pieces,
                     pa.array([x["log_probability"] for x in flat]), pa.array([x["log_inclusion"] for x in flat]),
                     pc.equal(_texts(pieces, spelling), whole.take(owner))],
                    names=["doc_id", "sample", "pieces", "log_probability", "log_inclusion", "decodes"])
                start = stop

    seed = F.xxhash64("doc_id") if key is None else F.xxhash64(key)
    return documents.select("doc_id", "text", seed.alias("seed")).mapInArrow(
        batches, "doc_id long, sample int, pieces array<int>, log_probability double, log_inclusion double, decodes boolean")


def decode(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``samples`` with the ``text`` that its ``pieces`` spell; null pieces give null."""
    ship_package(samples.sparkSession)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(vocabulary.spelling, pa.binary())
        for part in parts:
            text = _texts(part.column("pieces"), spelling)
            yield pa.RecordBatch.from_arrays([*part.columns, text],
                                             names=[*part.schema.names, "text"])

    return samples.mapInArrow(batches, T.StructType([*samples.schema.fields, T.StructField("text", T.StringType())]))
