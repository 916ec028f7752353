"""Tests for per-host template inference and main text extraction from HTML pages."""

from __future__ import annotations

import html
import re

import pytest

from castmill.llm import queries
from castmill.llm.corpus import SCHEMAS, read_table
from castmill.llm.html_pages import Page, extract_page_text
from castmill.llm.html_templates import infer_templates, extract_main_text
from tests.llm.support import create_df, prose, with_conflicting_columns


def site(spark, markups, host="news.example"):
    rows = [
        (page_id, f"https://{host}/{page_id}", markup)
        for page_id, markup in enumerate(markups)
    ]
    return create_df(spark, rows, SCHEMAS["pages"])


def extract_texts(pages_df) -> list[str]:
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("just  some\ntext", "just some text"),
        ("<p>a &amp;lt; b &#233;&#x1F600; 1 < 2</p>", "a &lt; b é😀 1 < 2"),
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        (
            "<script>'</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes</p>",
            "yes",
        ),
        (
            "<nav><a href=x>Home</a></nav><div class='ad'>Buy</div><footer>Legal</footer>",
            "",
        ),
        (
            "<article><header><h1>Head</h1></header><p>Body</p><form>Join</form>",
            "Head Body",
        ),
        ("<form><main><p>All of it</p></main></form>", "All of it"),
        (
            "<article><p>A <a href=x>b</a>.<ul><li>c<li>d</ul><table><tr><td>e<td>f",
            "A b. c d e f",
        ),
        (
            "<form><div><p>A page inside one form</div></form><form>Join",
            "A page inside one form",
        ),
        (
            "<div class='post has-comments tag-cookies'>Story</div><p class=comments>Reply",
            "Story",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<article>Short</article><div id=readerComments><article>Much longer reply",
            "Short",
        ),
        (
            "<p>seen</p><p hidden>not</p><p style='display: none'>nor</p><p>cut <a hre",
            "seen cut",
        ),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep", id="deep"),
        pytest.param(
            "<p>&#" + "9" * 9000 + ";</p>" + "<a b='" * 9000, "�", id="hostile"
        ),
    ],
)
def test_extracts_page_text_without_template(markup, expected):
    assert extract_page_text(Page(markup, 0), {}) == expected


def test_template_extracts_articles_without_semantic_markup(spark, rng):
    legal_notice = prose(rng, 200)
    donation_prompt = "Please support our work."
    articles = [
        [prose(rng, 50) for _ in range(rng.randint(1, 5))] for _ in range(30)
    ] + [["Tiny."]]
    markups = [
        f"<div><a href=/>{prose(rng, 9)}</a></div><div>{prose(rng, 12)}</div>"
        f"<div>{''.join(f'<p>{text}</p>' for text in [*article, donation_prompt])}</div><div>{legal_notice}</div>"
        for article in articles
    ]
    expected = [" ".join(article) for article in articles]
    assert extract_texts(site(spark, markups)) == expected
    assert not any(
        extract_page_text(Page(markup, 0), {}) in expected for markup in markups
    )


def test_infers_separate_template_for_small_section_of_large_host(spark, rng):
    legal_notice = prose(rng, 200)
    articles, notes = ([prose(rng, 50) for _ in range(count)] for count in (1000, 30))
    markups = [f"<article><p>{article}</article>" for article in articles]
    markups += [
        f"<div>{prose(rng, 12)}</div><div><p>{note}<p>Please support us.</div><div>{legal_notice}</div>"
        for note in notes
    ]
    assert extract_texts(site(spark, markups)) == articles + notes


def test_preserves_text_of_duplicate_articles_in_separate_layout(
    spark, rng, without_broadcasts
):
    articles = [prose(rng, 50) for _ in range(100)]
    markups = [f"<div><p>{article}</div>" for article in articles]
    markups += [
        f"{markups[0]}<section>Printed at {hour}</section>" for hour in range(4)
    ]
    assert extract_texts(site(spark, markups)) == articles + articles[:1] * 4


def test_duplicate_pages_and_shared_quotes_are_not_boilerplate(
    spark, rng, without_broadcasts
):
    quote = "A line that half of the articles quote."
    articles = [[prose(rng, 30), *[quote] * (i % 2)] for i in range(60)]
    markups = [f"<article><p>{'<p>'.join(article)}</article>" for article in articles]
    assert extract_texts(site(spark, markups)) == [
        " ".join(article) for article in articles
    ]
    assert extract_texts(site(spark, markups[:1] * 30)) == articles[0] * 30


def test_preserves_article_text_when_only_ads_differ(spark, rng):
    markups = [
        f"<p class=ad>{prose(rng, 5)}<article><p>The only story." for _ in range(9)
    ]
    assert extract_texts(site(spark, markups)) == ["The only story."] * 9


def test_template_excludes_equivalence_class_with_inconsistent_order(spark, rng):
    def get_template_size(fragments):
        markups = [f"<p>{prose(rng, 5)}</p>{fragment}" for fragment in fragments * 5]
        return len(infer_templates(site(spark, markups)).first().template)

    section = "<section></section>"
    figure = "<figure></figure>"
    assert get_template_size(["", section + figure]) == 4
    assert get_template_size(["", section + figure, figure + section]) == 2


def test_returns_one_result_per_edge_case_row(spark):
    long_text = "word " * 200_000 + "end"
    rows = [(1, None, "<p>a</p>"), (2, "::", "<p>b</p>"), (3, "http://x.example", None)]
    rows += [(4, "http://x.example", f"<p>{long_text}")] * 2 + [(None, None, None)]
    pages_df = with_conflicting_columns(create_df(spark, rows, SCHEMAS["pages"]))
    assert extract_texts(pages_df) == ["", "a", "b", "", long_text, long_text]
    assert extract_texts(site(spark, [])) == []


def test_extracts_exact_article_text_from_sample_pages(spark, usual_folder):
    def extract_article(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, usual_folder, "pages").collect()
    expected = {row.page_id: extract_article(row.html) for row in pages}
    actual = queries.page_texts(spark, usual_folder).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
