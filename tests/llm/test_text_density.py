"""Tests for main-text extraction on synthetic HTML pages."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabrisk.llm import queries
from tabrisk.llm.text_density import composite_density, extract_main_text, main_text
from tests.llm.corpora import generate_text
from tests.support import collect_by_key, load, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, THIRD, NOISE = (generate_text(seed, 70) for seed in range(4))
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(9, 12).split()
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
ADVERSARIAL_HTML_FRAGMENTS = [
    "<div>",
    "<b><p>",
    "</p>",
    "<!--",
    '<a x="',
    "<script>",
    "<",
    "&#9999999999",
    "<li>x",
]
HTML_FUZZ_TOKENS = '<p> </p> <a> </a> <div> </div> <nav> <article> <li> <td> <h1> word &# < > "'.split()


def test_composite_density_matches_manual_calculation():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2) / math.log(base)
    )
    assert (
        composite_density(30, 6, 30, 3, 0.25) == composite_density(0, 0, 0, 0, 0.0) == 0
    )


def test_extracts_article_by_density_without_semantic_markup():
    sidebar = f'<div><h3>More</h3><ul>{LINKS_HTML}</ul><div>Read <a href="/x">our other stories</a></div></div>'
    footer = f'<div><div>© 2024 <a href="/">Example</a> <a href="/t">Terms</a></div><ul>{LINKS_HTML}</ul></div>'
    assert (
        main_text(
            f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div>{sidebar}</div>{footer}"
        )
        == ARTICLE_TEXT
    )
    assert (
        main_text(
            f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>{footer}</table>"
        )
        == ARTICLE_TEXT
    )


def test_drops_unmarked_notices_and_comments_but_keeps_short_article_sections():
    comments = "".join(
        f'<div><a href="/u">reader</a><p>{generate_text(seed, 25)}</p></div>'
        for seed in range(8)
    )
    sections = f'<div class="k">{ARTICLE_HTML}<div><a href="/buy">Buy now</a></div></div><div class="k"><p>{THIRD[:150]}</div>'
    page = f"<ul>{LINKS_HTML}</ul><div>{NOISE[:150]}</div><div><p>{THIRD[-150:]}</p>{sections}<div>{comments}</div></div>"
    assert (
        main_text(page)
        == f"{THIRD[-150:].strip()}\n\n{ARTICLE_TEXT}\n\n{THIRD[:150].strip()}"
    )


def test_keeps_second_section_above_density_threshold():
    page = f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div><div><p>{THIRD}<p>{NOISE}</div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\n{THIRD}\n\n{NOISE}"


@pytest.mark.parametrize("container", ["article", "main", 'div class="post"'])
def test_drops_marked_boilerplate_regardless_of_density(container):
    page = f"""<html><head><title>{NOISE}</title><style>p{{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><div id="cookieNotice"><p>{NOISE}</p></div>
        <{container}><h1>A title</h1><p>{FIRST}</p><div class="ad-slot">{NOISE}</div><p>Short.</p>
        <script>document.write("</p><p>{NOISE}")</script><ul>{LINKS_HTML}</ul><p hidden>{NOISE}</p><!-- <p>{NOISE} -->
        <p>{SECOND}</p><form><p>{NOISE}</p><button>Send</button></form></{container.split()[0]}>
        <section class="comments">{f"<article><p>{NOISE}</p><p>{THIRD}</p></article>" * 9}</section>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer></body></html>"""
    assert main_text(page) == ARTICLE_TEXT


def test_limits_content_to_article_element_and_keeps_its_header():
    article = f"<article><header><h1>A title</h1></header><div><p>{FIRST}<p>Short.<p>{SECOND}</div></article>"
    assert {
        main_text(f"{article}<div>{f'<p>{NOISE}' * count}</div>") for count in (1, 5)
    } == {ARTICLE_TEXT}


def test_teaser_with_title_does_not_replace_adjacent_content():
    teaser = "<article><h1>A title</h1><p>Read on.</p></article>"
    assert (
        main_text(f"<ul>{LINKS_HTML}</ul>{teaser}<div><p>{FIRST}<p>{SECOND}</div>")
        == f"{FIRST}\n\n{SECOND}"
    )


@pytest.mark.parametrize("count", [1, 6])
def test_keeps_all_dense_sibling_articles(count):
    siblings = f"<article><p>{THIRD}</p><p>{FIRST}</p></article>" * count
    page = (
        f"<ul>{LINKS_HTML}</ul><div><article>{ARTICLE_HTML}</article>{siblings}</div>"
    )
    assert main_text(page) == ARTICLE_TEXT + f"\n\n{THIRD}\n\n{FIRST}" * count


def test_page_wrapper_is_not_treated_as_boilerplate():
    assert (
        main_text(
            f'<form><div class="with-sidebar"><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>'
        )
        == ARTICLE_TEXT
    )
    assert (
        main_text(
            f'<article class="has-comments">{ARTICLE_HTML}</article><aside>{NOISE * 5}</aside>'
        )
        == ARTICLE_TEXT
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<ARTICLE><h2>Fish &amp; chips &lt;b&gt;</h2><p title="a > b"><b>caf&eacute;\n\t au<br>lait &#x1F642;&#65;
        <p>un<i>broken</i> <a href=/x>link</a>, 1 < 2</b></span>
        <ul><li>one<li>two</ul>loose<pre> a\n b </pre></article>"""
    blocks = [
        "Fish & chips <b>",
        "café au lait 🙂A",
        "unbroken link, 1 < 2",
        "one",
        "two",
        "loose",
        "a b",
    ]
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize("piece", ADVERSARIAL_HTML_FRAGMENTS)
def test_parses_adversarial_html_in_linear_time(piece):
    start_time = time.process_time()
    assert main_text(f"<article><p>{FIRST}</p>{piece * 50_000}").startswith(FIRST)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_normalises_whitespace_for_arbitrary_markup(tokens):
    assert all(
        block == " ".join(block.split())
        for block in main_text(" ".join(tokens)).split("\n\n")
    )


def test_returns_one_row_per_input_row_without_shuffle(table):
    long_text = generate_text(5, 300_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        ("just  🙂", "just 🙂"),
        (f"<p>{long_text}", long_text),
    ]
    rows = [
        (page_id or None, None, page_html, "other")
        for page_id, (page_html, _) in enumerate(cases)
    ]
    result_df = extract_main_text(
        table([*rows, rows[3]], f"{PAGES_SCHEMA}, text string")
    )
    expected = [
        (page_id or None, None, text, len(text))
        for page_id, (_, text) in enumerate(cases)
    ]
    assert list(map(tuple, result_df.collect())) == [*expected, expected[3]]
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(table([], PAGES_SCHEMA)).collect() == []


def test_query_extracts_exact_article_text_from_shared_pages(spark, medium):
    rows_by_id = collect_by_key(queries.page_main_texts(spark, medium), "page_id")
    for page in load(medium, "pages").itertuples():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert rows_by_id[page.page_id].text == "\n\n".join(filter(None, blocks))
        assert (
            main_text(page.html.replace("article>", "div>"))
            == rows_by_id[page.page_id].text
        )
