"""Archives, page texts, URL verdicts and chat examples."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode
from fractions import Fraction

import pytest

from logloom.llm import chat_examples, site_style, url_templates, warc_archive


@pytest.mark.parametrize("chunk_bytes", [1 << 16, 5])
def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_archive, "CHUNK_BYTES", chunk_bytes)
    pages = ["<p>é梦</p>", None, "", "<p>é梦</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb", "ends in WARC/1.1", "x" * 200, "\r\n\r\n"]
    urls = ["http://a.b/\r\nX: y", "http://a.b/WARC/1.1", "http://a.b/\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"]  # made up to look like headers
    rows = [(i, urls[i % 3], p, "z") for i, p in enumerate(pages)]
    warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"),
                                str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    chunks = warc_archive.read_chunks(spark, str(tmp_path / "w")).cache()
    data = [(p or "").encode() for p in pages]
    last = {d: i for i, d in enumerate(data)}
    found = {r.page_id: tuple(r)[1:] for r in warc_archive.read_payloads(chunks).collect()}
    assert found == {i: (len(d), b32encode(hashlib.sha1(d).digest()).decode(), "response" if last[d] == i else "revisit",
                         None if last[d] == i else last[d]) for i, d in enumerate(data)}
    stored: dict[int, bytes] = {}
    for r in chunks.orderBy("page_id", "chunk_no").collect():
        assert len(r.data) <= chunk_bytes
        stored[r.page_id] = stored.get(r.page_id, b"") + r.data
    assert stored == {i: d if last[d] == i else b"" for i, d in enumerate(data)}
    running = {(r.page_id, r.end): r.digest for r in warc_archive.running_digests(chunks).collect()}
    assert all(digest == b32encode(hashlib.sha1(stored[i][:end]).digest()).decode() for (i, end), digest in running.items())


def test_markup_tells_blocks_and_frames():
    page = """<head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We</div><main>
        <header><h2>T&eacute;st</h2></header>a <b>b</b><br>c<script>x = "</p>"</script><ul><li>one<li>two</ul>
        <section id=comments><p>nice!</p></section><p>last &lt;p&gt;</main><div>after"""
    blocks, _ = site_style.page_blocks(page)
    assert [b.text for b in blocks if b.main and not b.framed] == ["Tést", "a b c", "one", "two", "last <p>"]


def test_parts_that_a_site_repeats_are_removed(spark):
    def page(i: int) -> str:
        return f"<div class=top>Read our paper daily</div><div class=t>Story {i}</div><div class=t>Told {i} times</div><div class=end><p>Bye</div>"

    rows = [(i, f"http://Site.example/{i}", page(i)) for i in range(20)] + [(50, "http://small.example/", page(50)), (51, None, None), (52, "x", "")]
    found = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story {i}\n\nTold {i} times" for i in range(20))
    assert found[50] == "Read our paper daily\n\nStory 50\n\nTold 50 times\n\nBye" and found[51] == found[52] == ""


def test_copies_of_a_page_keep_their_text(spark):
    page = "<h1>Told once</h1>" + "".join(f"<p>Part {i}</p>" for i in range(5))
    rows = [(i, f"http://site.example/{i}", page) for i in range(150)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"\n\n".join(["Told once", *(f"Part {i}" for i in range(5))])} and len(found) == 150


def test_marks_on_a_wrapper_do_not_empty_a_page(spark):
    def page(i: int) -> str:
        return f"<nav>Home</nav><p>Story {i} was told and heard {i} times</p>"

    wrapped = ["<form>{}</form>", "<div class='site no-sidebar'><form>{}</form></div>", "<aside>Links<article>{}</article></aside>"]
    rows = [(100 * k + i, f"http://{'large' if i < 20 else i}{k}.example/{i}", w.format(page(i))) for k, w in enumerate(wrapped) for i in range(22)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i % 100} was told and heard {i % 100} times" for i, _, _ in rows}


def test_comments_and_sidebars_go_however_varied_and_long(spark):
    # made-up pages: every text is unique to its page
    def page(i: int, body: str) -> str:
        return body.format(story=f"<h1>Tale {i}</h1><p>It was told {i} times and will be told again</p>",
                           comments="<section class=comments>" + f"<p>reader {i} wrote {i * 7} words</p>" * 40 + "</section>",
                           aside=f"<div class=sidebar><p>see also {i * 3} and {i * 5}</p></div>")

    bodies = ["<article>{story}{comments}</article>{aside}", "<div>{story}</div>{comments}{aside}"]
    rows = [(1000 * k + i, f"http://{'large' if i < 20 else f'small{i}'}.{k}/{i}", page(i, b)) for k, b in enumerate(bodies) for i in range(23)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} \
        == {n: f"Tale {n % 1000}\n\nIt was told {n % 1000} times and will be told again" for n, _, _ in rows}


def test_headings_that_every_article_has_stay(spark):
    page = "<nav>Home</nav><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs and {1} spoons of flour</p></article>"
    rows = [(i, f"http://cook.example/{i}", page.format(i, i * i)) for i in range(30)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Dish {i}\n\nIngredients\n\n{i} eggs and {i * i} spoons of flour" for i in range(30)}


def test_templates_take_the_labels_of_their_urls(spark):
    rows = [(i, f"http://h/{'tag' if i % 2 else 'story'}/{i}", None if i % 5 == 0 else bool(i % 2)) for i in range(100)]
    frame = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    found = {r.page_id: (r.template, r.verdict) for r in url_templates.judge_urls(frame, [], bad=frame.spam).collect()}
    assert found == {i: ("/tag/*", "block") if i % 2 else ("/story/*", "allow") for i in range(100)}


def test_alike_sections_judge_by_their_labels_together(spark):
    # made up: a doubled slash keeps a URL from fitting the rule of its section
    sections = ["cart", "login", "tag"]
    urls = [f"http://shop.example/{s}/{i}" for s in sections for i in range(2)] + [f"http://shop.example//{s}/9" for s in sections]
    urls += [f"http://shop.example/news/{i}" for i in range(20)]
    rules = [url_templates.Rule("block", "shop.example", f"/{s}/") for s in sections]
    found = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(found[i].rule, found[i].verdict, found[i].bad_share) for i in (6, 7, 8)] == [(None, "block", 6 / 11)] * 3
    assert {(found[i].verdict, found[i].bad_share) for i in range(9, 29)} == {("allow", 0.0)}


def test_shares_of_merged_sections_agree_with_plain_counting(spark):
    rng = random.Random(5)
    rows = []
    for host in range(12):
        for section in range(rng.randint(1, 9)):
            odds = rng.choice([0, 0, 0.3, 0.5, 0.9, 1])
            rows += [(f"http://h{host}/s{section}/{i}", rng.choices([None, rng.random() < odds], [1, 4])[0]) for i in range(rng.randint(5, 30))]
    expected = {}
    for host in range(12):
        labels = {}
        for url, bad in rows:
            if url.startswith(f"http://h{host}/") and bad is not None:
                labels.setdefault(url.split("/")[3], []).append(bad)
        shares = {s: Fraction(sum(x), len(x)) for s, x in labels.items()}
        groups = []
        for share in sorted(set(shares.values())):
            new = [s for s in shares if shares[s] == share]
            n, bad = (sum(f(labels[s]) for s in new) for f in (len, sum))
            if groups:
                m, worse = (sum(f(labels[s]) for s in groups[-1]) for f in (len, sum))
                mean = Fraction(bad + worse, n + m)
                if (Fraction(bad, n) - Fraction(worse, m)) ** 2 < 4 * mean * (1 - mean) * (Fraction(1, n) + Fraction(1, m)):
                    groups[-1] += new
                    continue
            groups.append(new)
        for group in groups:
            together = [x for s in group for x in labels[s]]
            expected |= {(f"h{host}", f"/{s}/*"): sum(together) / (len(together) + 2) for s in group}
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, spam boolean")
    found = url_templates.judge_urls(frame, [], bad=frame.spam).collect()
    assert {(r.host, r.template): r.bad_share for r in found} == expected
    assert all((r.verdict == "block") == (r.bad_share >= 0.5) for r in found)
