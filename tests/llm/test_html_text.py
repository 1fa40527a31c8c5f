"""Test main-text extraction on synthetic sites and the corpus pages."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hireledger.llm import plans
from hireledger.llm.html_lines import Page
from hireledger.llm.html_text import lcs_mask, extract_main_text
from tests.llm.support import generate_text, stored, table

COLUMNS = "page_id url html"
BROKEN_MARKUP = "<p> </p> <div> </div> <article> <header> <h1> <a> <![ <!-- <script> &# &#x110000; < x".split()
LINE_IDS_STRATEGY = st.lists(st.integers(0, 4), max_size=14)


def extract_texts(spark, rows: list[tuple], **options: bool) -> list[str]:
    return [
        row.text
        for row in extract_main_text(table(spark, rows, COLUMNS), **options)
        .orderBy("page_id")
        .collect()
    ]


@given(LINE_IDS_STRATEGY, LINE_IDS_STRATEGY)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    common_lines = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]

    remaining = iter(right)
    assert all(line in remaining for line in common_lines)
    assert len(common_lines) == lcs_length(0, 0)


@given(st.lists(st.sampled_from(BROKEN_MARKUP)))
def test_parses_malformed_markup(fragments):
    assert all(line.text.encode() for line in Page("".join(fragments)).lines)


def test_extracts_article_text_from_corpus_pages(spark, corpus):
    def extract_article(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.S)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in stored(corpus, "pages")
    ]

    actual = plans.page_texts(spark, str(corpus)).collect()

    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert all(row.n_chars == len(row.text) for row in actual)


def test_diffing_removes_unmarked_boilerplate_across_all_ranges_of_large_host(spark):
    rows = [
        (
            page_id,
            f"https://Site.example:8080/{section}/{page_id}?ref={page_id % 3}",
            f"<div>Welcome</div><div>All {section}</div><div>{generate_text(page_id, 30)}</div><div>Imprint</div>",
        )
        for page_id, section in enumerate(["news", "sport"] * 40)
    ]

    assert extract_texts(spark, rows) == [
        generate_text(page_id, 30) for page_id in range(80)
    ]


def test_markup_rules_remove_varying_boilerplate_and_keep_shared_article_text(spark):
    def build_page(page_id: int) -> str:
        return f"""<title>T{page_id}</title><body class="has-sidebar"><header><h1>Site</h1></header>
            <nav>Menu {page_id}</nav>
            <div class="cookie-notice">Cookies {page_id}</div><main><article><header><h1>Head {page_id}</h1></header>
            <p>Sha<b>red</b>\n &amp;&nbsp;quoted<div>Print this</div><script>a="</p>"</script>
            <ul><li>Own<li>{page_id}<span class="ad">Buy</span></ul><form><p>Name {page_id}</form>
            <section id="comments"><article><p>First {page_id}</article></section></article></main><footer>{page_id}"""

    rows = [
        (page_id, f"http://a.example/{page_id}", build_page(page_id))
        for page_id in (1, 2)
    ]

    assert extract_texts(spark, rows) == [
        "Head 1 Shared & quoted Own 1",
        "Head 2 Shared & quoted Own 2",
    ]
    assert (
        extract_texts(spark, rows, use_markup=False)[0]
        == "Menu 1 Cookies 1 Head 1 1 Name 1 First 1 1"
    )


def test_extracts_standalone_pages_with_edge_case_markup(spark):
    expected = {
        "<ARTICLE><H1>T</H1><P title='>'>a &lt; b &#x42; 1 < 2<BR/>c<svg/>d": "T a < b B 1 < 2 cd",
        '<form><div class="content"><p>Body</p></div><div>Send</div></form>': "Body",
        '<div class="content-sidebar-wrap"><p>Body</p><div class=sidebar><p>Side</div></div>': "Body",
        "<main><h1>Title</h1><div>Tags</div><article><p>Body</article></main>": "Title Body",
        '<article><h2 id="social">On</h2><section id="navigation-at-sea"><p>ships</section>': "On ships",
        "<ul><li><a href=/>Home</a></ul><p>Body</p><article><a href=x>Teaser</a></article>": "Body",
        "<article></article><div class=ad>Buy</div><p hidden>Secret": "",
        '<p>Cut off in <a href="x': "Cut off in",
        "<p>Unclosed" + "<!--" * 100_000: "Unclosed",
        "<div>" * 50_000 + "Deep" + "<a " * 100_000: "Deep",
        "&#" + "9" * 5000: "\ufffd",
    }

    assert extract_texts(
        spark, [(page_id, None, html) for page_id, html in enumerate(expected)]
    ) == list(expected.values())


def test_preserves_content_of_duplicate_cross_host_and_edge_case_pages(spark):
    shared_lines = [f"line {index}" for index in range(30_000)]
    rows = [
        (1, "http://a.example/x", "<p>Same</p>", "Same"),
        (1, "http://a.example/x", "<p>Same</p>", "Same"),
        (None, "http://a.example/y", "<p>Same</p>", "Same"),
        (2, "http://b.example/x", "<p>Same</p><p>B</p>", "Same B"),
        (3, None, "<p>Same</p><p>C</p>", "Same C"),
        (4, None, "<p>Same</p><p>D</p>", "Same D"),
        (5, "not a url", None, ""),
        (6, "", "", ""),
        (7, "http://c.example/1", "<p>".join([*shared_lines, "one"]), "one"),
        (8, "http://c.example/2", "<p>".join(["two", *shared_lines]), "two"),
    ]

    actual = extract_main_text(
        table(spark, [row[:3] for row in rows], COLUMNS)
    ).collect()

    assert Counter(row[:3] for row in actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_texts(spark, []) == []


def test_removes_boilerplate_from_consecutive_duplicate_pages(spark):
    def build_page(article_id: int, extra_html: str = "") -> str:
        return f"<title>T{article_id}</title><div>Welcome</div><div>{generate_text(article_id, 60)}</div>{extra_html}<div>Imprint</div>"

    cases = [
        *((1, build_page(1), generate_text(1, 60)) for _ in range(5)),
        *(
            (2, build_page(2, f"<nav>Menu {visit}</nav>"), generate_text(2, 60))
            for visit in range(30)
        ),
        *(
            (
                3,
                build_page(3, f"<div>Visit {visit}</div>"),
                f"{generate_text(3, 60)} Visit {visit}",
            )
            for visit in range(30)
        ),
    ]
    rows = [
        (page_id, f"http://a.example/{article_id}?utm_source={page_id}", html)
        for page_id, (article_id, html, _) in enumerate(cases)
    ]

    assert extract_texts(spark, rows) == [text for _, _, text in cases]


def test_reference_page_search_skips_longer_versions_of_same_page(spark):
    base_html = f"<title>T</title><div>Welcome</div><div>{generate_text(0, 30)}</div>"
    versions = [
        base_html,
        *(f"{base_html}<div>{generate_text(seed, 30)}</div>" for seed in range(1, 8)),
    ]
    pages = [*versions, "<title>U</title><div>Welcome</div><div>Other</div>"]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]

    assert extract_texts(spark, rows)[0] == generate_text(0, 30)
