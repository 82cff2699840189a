"""Near-duplicate documents, repeated lines and near-duplicate vectors against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa

from logloom.llm import embedding_duplicates as vectors
from logloom.llm import line_duplicates as lines
from logloom.llm import near_duplicates as docs
from logloom.llm import components
from logloom.llm.components import connected_components
from logloom.llm.tables import stored


def groups(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng: random.Random, words: list[str], n: int) -> str:
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_a_long_ascending_chain_needs_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    chain = spark.range(10_000).selectExpr("id a", "id + 1 b")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}
    assert written.count("links") < 20


def test_document_groups_match_brute_force(spark):
    rng = random.Random(3)
    bases = [[f"b{b}x{i}" for i in range(rng.randrange(60, 300))] for b in range(6)]
    texts = [edited(rng, bases[i % 6], rng.randrange(0, 6)) for i in range(150)]
    texts += [texts[0]] * 20 + [texts[0].upper().replace(" ", " \n "), None, "", " \t ", "one two", "One  two", "Ä ä", "ä ä", "x" * 100_000]
    rows = [(i, t, "other", True) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in docs.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, keys string, kept boolean")).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = groups(sets, linked)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} \
        == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1:]


def test_line_classes_match_brute_force_in_short_and_long_lists(spark):
    rng = random.Random(5)
    base = "the quick brown fox jumps over the lazy dog"

    def edit(s: str) -> str:
        i = rng.randrange(len(s) + 1)
        return rng.choice([s[:i] + rng.choice("xyé") + s[i:], s[:i] + s[i + 1:], s[:i] + rng.choice("xyé") + s[i + 1:]])

    rows = [(i, "\n".join([edit(edit(base)), " " + edit(base) + "\r", f"short {i}"]), "a") for i in range(60)]
    rows += [(90, None, "a"), (91, "", "a"), (92, "\n\n", "a"), (93, base + "\n" + base, "a")]
    found = {(r.doc_id, r.line_no): r for r in lines.line_classes(
        spark.createDataFrame(rows, "doc_id long, text string, line string")).collect()}
    held = {(d, n): x.strip() for d, t, _ in rows for n, x in enumerate((t or "").split("\n")) if len(x.strip()) >= 20}
    expected = groups(held, [(a, b) for a, b in combinations(held, 2) if near(held[a], held[b])])
    assert {k: (r.class_doc_id, r.class_line_no) for k, r in found.items()} == expected
    assert all(r.kept == (k == expected[k]) for k, r in found.items())


def test_repeated_lines_are_dropped_from_later_documents_only(spark):
    notice, body = "Copyright by the people who wrote this", "A line that no other document has"
    rows = [(1, f"{notice}\n{body}\nok", 10, "x"), (2, f"ok\n{notice}.\nmore", 9, "x"), (3, notice, 9, "x"), (4, "", 0, "x"), (5, None, None, "x")]
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string"))
    assert kept.columns == ["doc_id", "text", "n_chars", "kept"]
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        1: (f"{notice}\n{body}\nok", len(notice + body) + 4), 2: ("ok\nmore", 7), 4: ("", 0), 5: (None, None)}


def test_documents_keep_columns_named_like_those_of_the_line_step(spark):
    rows = [(1, "A line that comes twice in all", "a", 1, [5], 6), (2, "A line that comes twice in all\nother", "b", 2, [6], 7)]
    names = "doc_id long, text string, lines string, row int, repeated array<int>, `line.no` int"
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, names))
    assert kept.columns == ["doc_id", "text", "lines", "row", "repeated", "line.no"]
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "other", *rows[1][2:])]


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((4, 12))
    rows = [(i, (centres[i % 4] + 0.28 * rng.standard_normal(12)).tolist(), i % 2) for i in range(240)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]
    rows += [(400, None, 1), (401, [0.0] * 12, 1), (402, [float("nan")] * 12, 1), (403, [1.0, None], 1), (404, [], 1),
             (405, [1.0, 2.0], None), (406, [1.0, 2.0], 1), (407, [2.0, 4.0], 1), (408, [3.0], 0), (409, [float("inf"), 1.0], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.embedding_duplicates(frame).collect()}
    usable = [(i, np.array(v), x) for i, v, x in rows
              if x is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and len(a[1]) == len(b[1])
              and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93]
    expected = groups([r[0] for r in rows], linked)
    assert found == {i: (sum(i in pair for pair in linked), c, c == i) for i, c in expected.items()}


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert docs.near_duplicates(documents).count() == 0
    assert lines.drop_repeated_lines(documents).count() == 0
    assert vectors.embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_members_of_a_large_family_meet_without_a_typical_member(spark):
    rng = random.Random(8)
    texts = {}
    for i in range(150):  # made up: one text with some of fifteen words exchanged
        words = [f"w{k}" for k in range(200)]
        for place in range(10, 190, 12):
            words[place] += rng.choice(["", "x"])
        texts[i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = docs.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == groups(sets, linked)
    assert 1 < len(set(groups(sets, linked).values())) < len(texts)


def test_memory_for_shingles_does_not_grow_with_the_rows_of_a_batch():
    def peak(rows: int) -> int:
        texts = [" ".join(f"w{i * 400 + k}" for k in range(400)) for i in range(rows)]  # made up for this test
        batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array(texts)], names=["doc_id", "text"])
        tracemalloc.start()
        try:
            assert sum(len(found) for found in docs._set_batches(iter([batch]))) == rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(10)  # builds the tables that all later passes share
    assert peak(6000) < 1.2 * peak(1000)
