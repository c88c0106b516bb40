"""Operators on web pages; all pages and URLs are made up."""

import base64
import collections
import hashlib
import math
import random

import pytest

from dayroll.llm import archives, extraction, url_filter


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "https://a.example/x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b.example/\u00e9 y", "<p>\u00e9 other\r\n\r\n</p>"),
        (4, "no scheme", None), (5, "", ""), (None, None, "<p>same</p>"), (6, "x://long", "<b>x</b> " * 200_000),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize("least", [0, 5])
def test_archives_hold_each_payload_once(spark, pages, tmp_path, least):
    archives.write_archives(pages, str(tmp_path / "w"), least)
    rows = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, None}
    expected = {1: 2} | ({4: 5} if least == 0 else {})
    for page in pages.collect():
        row, payload = rows[page.page_id], (page.html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.refers_to == expected.get(page.page_id)
        assert row.record_type == ("revisit" if page.page_id in expected else "response")
        assert row.payload is None if page.page_id in expected else bytes(row.payload) == payload


PROSE = "This is the text of the page and it is long enough for the rules to see that it is the one that was meant. "


ITALIAN = "Ogni mattina Giulia apriva le finestre della vecchia casa e guardava il mare, mentre suo fratello preparava caffè e pane. " * 2
RUSSIAN = "Каждое утро старый мельник спускался к реке и смотрел, насколько поднялась вода после ночного дождя. " * 3
LEGAL = "Initial Developer hereby grants You worldwide, royalty-free, non-exclusive license, subject to third party intellectual property claims. " * 2
TAGS = "garden tools spade rake hose bucket gloves seeds " * 6


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", ""),
    (f"<nav><a href=/>Home</a></nav><article><h1>A&nbsp;title</h1><p>{PROSE}<br>x<p>Short.</article><footer>(c)</footer>", f"A title\n\n{PROSE}x\n\nShort."),
    (f"<div><p>{PROSE}</p><p>Tail.</p></div><div class='cookie-notice'><p>{PROSE}</p></div>", f"{PROSE.strip()}\n\nTail."),
    (f"<article><p>{PROSE}</p><section id=comments><p>{PROSE}</p></section><p>End.</p></article>", f"{PROSE.strip()}\n\nEnd."),
    (f"<script>var a='<p>{PROSE}</p>'</script><style>p{{}}</style><main>Only <i>this</i>\n &lt;text&gt;</main>", "Only this <text>"),
    (f"<ul><li><a href=/1>{PROSE}</a></li></ul><p>{PROSE}", PROSE.strip()),
    ("<article><div><p>Cut", "Cut"),
    *((f"<div><p>{long}<p>Short.</div>", f"{long.strip()}\n\nShort.") for long in (ITALIAN, RUSSIAN, LEGAL)),
    (f"<div><p>{PROSE * 3}<p>{RUSSIAN}<p>{TAGS}</div>", f"{(PROSE * 3).strip()}\n\n{RUSSIAN.strip()}"),
    (f"<div class='content has-sidebar'><article><p>{PROSE}</article></div>", PROSE.strip()),
    (f"<div class='layout no-sidebar'><p>{PROSE}</div>", PROSE.strip()),
    (f"<div class='page widget'><article><h1>Title</h1><p>{PROSE}</article></div><p>(c)", f"Title\n\n{PROSE.strip()}"),
    (f"<main><h1>Title</h1><div class='social'><article><p>{PROSE}</article></div></main>", f"Title\n\n{PROSE.strip()}"),
    (f"<form id=aspnetForm><nav>Menu</nav><article><p>{PROSE}</article></form>", PROSE.strip()),
    (f"<form id=aspnetForm><nav>Menu</nav><div><p>{PROSE}</div></form>", PROSE.strip()),
    (f"<form><p>{PROSE}{PROSE}<div class=related><article><p>{PROSE}</article></div></form>", (PROSE * 2).strip()),
    (f"<div><p>{PROSE}{PROSE}</div><div class=related><article><p>{PROSE}</article></div><form><p>{PROSE}</form>", (PROSE * 2).strip()),
    (f"<article><p>{PROSE}{PROSE}</article><div id=comments><article><p>{PROSE}</article></div>", (PROSE * 2).strip()),
    (f"<article><h1><a href=/x>Linked title</a></h1><p>{PROSE}</article>", f"Linked title\n\n{PROSE.strip()}"),
    (f"<article><p>{PROSE}<p>See <a href=/y>the full report on rivers</a></p></article>", f"{PROSE.strip()}\n\nSee the full report on rivers"),
    (f"<article><p>{PROSE}<ul><li><a href=/1>One</a><li><a href=/2>Two</a><li><a href=/3>Three</a></ul></article>", PROSE.strip()),
    (f"<article><h2 id='social-history'>Social history</h2><p>{PROSE}</article>", f"Social history\n\n{PROSE.strip()}"),
    (f"<article><p>{PROSE}<div class='share-price'>It rose to 7.</div></article>", f"{PROSE.strip()}\n\nIt rose to 7."),
    (f"<article><svg><path d='M0'><p>{PROSE}</article>", PROSE.strip()),
    (f"<article><p>{PROSE}<div class='related-posts box'>More</div><div id='comment-list-2'>Nice</div></article>", PROSE.strip()),
])
def test_main_text(html, text):
    assert extraction.main_text(html) == text


def test_extraction_keeps_rows_and_columns(pages):
    rows = extraction.extract_text(pages).collect()
    assert len(rows) == 7 and all(r.text is not None for r in rows)
    assert extraction.extract_text(pages.limit(0)).columns == ["page_id", "url", "html", "text"]


def test_url_rules_and_models(spark):
    rows = [(i, f"http://www.shop{i % 7}.test/good/page{i}") for i in range(60)] + [(100 + i, f"http://x{i % 7}.bad/spam/{i}") for i in range(60)]
    rows += [(500, "HTTP://New.Test2/good/page7?q"), (501, "http://other.top/spam/77#x"), (502, None), (503, "no scheme"), (504, "a://b.TEST/good/x://y")]
    rules = (("test/", "allow"), ("bad/", "block"), ("shop1.test/good/page1", "block"))
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert len(found) == len(rows)
    assert (found[1].rule, found[1].verdict) == ("shop1.test/good/page1", "block")
    assert (found[8].rule, found[8].verdict, found[8].host) == ("test/", "allow", "www.shop1.test")
    assert (found[500].host, found[500].path, found[500].rule, found[500].verdict) == ("new.test2", "/good/page7", None, "allow")
    assert found[501].verdict == "block"
    assert (found[502].host, found[502].path, found[502].verdict) == ("", "", "allow") == (found[503].host, found[503].path, found[503].verdict)
    assert (found[504].host, found[504].path, found[504].rule) == ("b.test", "/good/x:", "test/") or found[504].path == "/good/x://y"


def test_url_models_tell_all_contexts_apart(spark):
    draw = random.Random(5)
    urls = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40)) + draw.choice((".good/", ".bad/", ".new/")) for _ in range(2000)]
    seen = {"good": collections.Counter(), "bad": collections.Counter()}
    for url in urls:
        padded = "^^^^^" + url
        seen.get(url.split(".")[1].strip("/"), collections.Counter()).update(padded[i - n : i] for i in range(5, len(padded) + 1) for n in range(1, 6))
    assert len(seen["good"]) > 1 << 16

    def chance(counts, text):
        value = 1 / 128
        for n in range(2, 6):
            value = (counts[text[-n:]] + url_filter.MIXED * value) / (counts[text[-n:-1]] + url_filter.MIXED)
        return value

    def score(url):
        ends = [("^^^^^" + url)[i - 5 : i] for i in range(6, len(url) + 6)]
        return sum(math.log(chance(seen["good"], e) / chance(seen["bad"], e)) for e in ends) / len(url)

    rows = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(urls)], "page_id bigint, url string")
    found = {r.page_id: r.score for r in url_filter.judge_urls(rows, (("good/", "allow"), ("bad/", "block"))).collect()}
    for i in range(1, 300):
        assert found[i] - found[0] == pytest.approx(score(urls[i]) - score(urls[0]), abs=1e-6)
