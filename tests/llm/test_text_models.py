"""Language spans, leaked test items and subword samples."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from logloom.llm import contamination, language_spans

ENGLISH = "the weather was fine and the children were playing in the garden with their friends".split()
GERMAN = "das wetter war schön und die kinder spielten im garten mit ihren freunden".split()
GREEK = "ο καιρός ήταν καλός και τα παιδιά έπαιζαν στον κήπο".split()


def prose(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(1)
    samples = [("en", ENGLISH), ("de", GERMAN), ("el", GREEK)]
    labelled = [(i, prose(rng, words, 40), lang) for i, (lang, words) in enumerate(samples * 20)]
    model = language_spans.learn(spark.createDataFrame([*labelled, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "el", "en"]
    english, german = prose(rng, ENGLISH, 30), prose(rng, GERMAN, 50)
    rows = [(0, english), (1, f"{english}. {german}!"), (2, None), (3, ""), (4, "12 -- 34"), (5, prose(rng, GREEK, 5)), (6, "Привет"),
            (7, prose(rng, GERMAN, 30_000))]
    found = {r.doc_id: r for r in language_spans.label_spans(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "el", "de"]
    assert found[6].lang_pred in model.languages and found[4].spans == [] and found[4].score == 0
    assert [(s.lang, rows[1][1][s.begin:s.end]) for s in found[1].spans] == [("en", english), ("de", german)]


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language_spans.held_out()
    found = language_spans.label_spans(documents.filter(held_out), language_spans.learn(documents.filter(~held_out)))
    right = found.join(documents, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_leaks_are_found_in_any_place_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    common = [f"c{i}" for i in range(300)]
    items = [(i, prose(rng, common, 30) + ". " + prose(rng, common, 6) + ".") for i in range(50)]
    items += [(90, None), (91, "too short"), (92, items[0][1]), (93, prose(rng, common, 200))]
    clean = [prose(rng, common, n) for n in (0, 5, 300, 20_000)]
    rows = [(0, items[3][1]), (1, clean[2] + " " + items[4][1].upper() + " " + clean[2]), (2, clean[3] + "\n" + items[0][1]), (3, None),
            (4, items[5][1][:60]), (5, "x " + items[93 - 40][1]), *((10 + i, t) for i, t in enumerate(clean))]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    found = contamination.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    leaks = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in found.collect()}
    assert leaks == {0: [3], 1: [4], 2: [0, 92], 3: [], 4: [], 5: [93], 10: [], 11: [], 12: [], 13: []}


def test_item_with_a_short_first_sentence_is_found_behind_other_text(spark):
    rng = random.Random(6)
    item = "Short one. " + prose(rng, [f"c{i}" for i in range(300)], 30) + "."
    found = contamination.find_leaks(spark.createDataFrame([(1, "before it,-" + item + "and after")], "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [x.item_id for x in found.first().leaks] == [7]


def test_short_items_and_items_without_spaces_are_found(spark):
    items = [(1, "Capital of Peru? Lima."), (2, "水の化学式は何ですか？答えはエイチツーオーです。"), (3, "ประเทศไทยมีเมืองหลวงชื่ออะไร กรุงเทพมหานคร"),
             (4, "法国的首都？巴黎"), (5, " "), (6, None), (7, "2 + 2?")]  # made up for the test
    rows = [(1, "He asked: capital  of\nPERU? Lima, they said"), (2, f"昨日の話。{items[1][1]}と言った"), (3, f"ถาม{items[2][1]}ครับ"), (4, f"问题：{items[3][1]}。"),
            (5, "Capital of Peru and Lima; 巴黎是法国的首都。水は飲み物です"), (6, None), (7, "so 2+2 it is")]
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {1: [1], 2: [2], 3: [3], 4: [4], 5: [], 6: [], 7: [7]}


def test_many_items_are_searched_in_slices(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, prose(rng, [f"c{i}" for i in range(500)], 30)) for i in range(20)]
    monkeypatch.setattr(contamination, "INDEX_ITEMS", 7)
    found = contamination.find_leaks(spark.createDataFrame(items, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {i: [i] for i, _ in items}
