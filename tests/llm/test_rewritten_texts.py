"""Fill-in-middle examples, exact copies and vector clusters against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from logloom.llm import centroid_clusters as clusters
from logloom.llm import exact_duplicates as copies
from logloom.llm import middle_filling as middles

DOCUMENTS = "doc_id long, text string, n long, key string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def filled(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    h = [int(sha(f"1:{doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    begin, end = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(p) for p in (units[:begin], units[begin:end], units[end:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_filled_middles_match_plain_python_and_are_reversible(spark):
    rng = random.Random(1)
    texts = [None, "", "a", " ", "\n", "<P>", "a<S>b", "x<M", "<", ">P>", "$1 \\ ${x}", "𝒳y\r\n ß\x00z\n", "S>" * 9]
    texts += ["".join(rng.choice(["<", ">", "P", "S", "Mm", " ", "\n", "é", "漢", "😀", "$", "\\E"]) for _ in range(rng.randrange(40)))
              for _ in range(300)]
    texts += ["word, " * 300_000, "x" * 2_000_000, "é" * 500_000]
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], DOCUMENTS)
    found = middles.fill_in_middle(docs)
    rows = found.withColumn("back", middles.restore(found.output, found.form)).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows} \
        == {i: filled(i, t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(docs.limit(0)).count() == 0
    assert middles.fill_in_middle(spark.createDataFrame([(None, "a b")] * 2, DOCUMENTS[:24])).distinct().count() == 1


def test_exact_copies_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(copies, "SLICE_ROWS", 50)  # several slices
    rng = random.Random(2)
    texts = ["Same text"] * 200 + ["sAME TEXT"] * 50 + [None, "", "", "Ä", "ä", "x" * 3_000_000, "X" * 3_000_000, " same text"]
    texts += [f"t{rng.randrange(150)}" for _ in range(300)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in zip(ids, texts)], DOCUMENTS)
    groups: dict[str, list[int]] = {}
    for i, t in zip(ids, texts):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""), []).append(i)
    assert {tuple(r) for r in copies.exact_duplicates(docs).collect()} \
        == {(i, max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def test_exact_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (0, "c")]
    found = copies.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted(
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (0, 0, 1, True)], key=str)
    assert copies.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filters_are_read_and_merged_without_loss():
    rng = np.random.default_rng(3)
    total: dict[int, int] = {}
    filters = []
    for n in (0, 1, 500, 3000):
        values, counts = np.unique(rng.integers(0, 1 << 44, n, np.uint64) // np.uint64(1 << 33), return_counts=True)
        counts += values.astype(np.int64) % 3
        filters.append(copies.build_filter(values, counts) if n else None)
        if n:
            assert [x.tolist() for x in copies.read_filter(filters[-1])] == [values.tolist(), counts.tolist()]
        for v, c in zip(values.tolist(), counts.tolist()):
            total[v] = total.get(v, 0) + c
    merged = copies.merge_filters([f for f in filters if f])
    assert dict(zip(*(x.tolist() for x in merged))) == total


def plain_clusters(vectors: dict[int, np.ndarray], k: int, rounds: int) -> dict:
    ids = sorted(vectors, key=lambda i: sha(f"2:{i}"))
    centroids = [vectors[i].copy() for i in ids[:k]]
    for last in [False] * rounds + [True]:
        near = {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        if last:
            return {i: (n, d, tuple(centroids[n])) for i, (d, n) in near.items()}
        for n in range(len(centroids)):
            mine = [vectors[i] for i in vectors if near[i][1] == n]
            if mine:
                centroids[n] = sum(mine) // len(mine)


def test_clusters_match_plain_kmeans_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=64) * (0.01 if i % 3 else 1)], 1) for i in range(400)]
    rows += [(400 + i, rows[i % 5][1], 1) for i in range(60)]  # equal vectors, so equal centroids
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1e30] * 64]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>, cluster int")
    found, centroids = clusters.cluster_vectors(table)
    expected = plain_clusters({i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, _ in rows}, 40, 5)
    assert {r.vec_id: (r.cluster, r.distance, tuple(centroids[r.cluster])) for r in found.collect()} == expected
    few, centroids = clusters.cluster_vectors(table.filter("vec_id < 3"))
    assert len(centroids) == 3 and {r.distance for r in few.collect()} == {0}
    assert clusters.cluster_vectors(table.filter("vec_id >= 1000"))[0].count() == 0


def test_largest_vectors_do_not_overflow(spark):
    edge = float((clusters.LARGEST // 64 - 1) / 256)
    points = clusters.walsh_hadamard(np.floor(256 * np.array([[edge] * 64, [-edge] * 64])).astype(np.int64))
    found, distance = clusters.nearest(points, points[1:])
    assert found.tolist() == [0, 0] and distance.tolist() == [64 * (2 * (clusters.LARGEST // 64 - 1)) ** 2, 0]
