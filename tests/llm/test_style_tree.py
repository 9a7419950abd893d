"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import random_text, with_conflicting_columns
from tripstrata.llm.dom import Page
from tripstrata.llm.pruning import Importance, PruningConfig, main_text
from tripstrata.llm.style_tree import build_style_tree, extract_main_text, node_keys
from tripstrata.sources.literals import create_local_df


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "url string, html string, wanted string")
    )


def extract_single_page_text(html: str) -> str:
    page = Page(html)
    return main_text(page, [Importance()] * len(page.elements), PruningConfig())


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, broadcast_nodes):
    rng = random.Random(3)
    slogan, disclaimer, promo = (random_text(rng, 60) for _ in range(3))

    def make_page(url: str | None, is_on_site: bool) -> tuple:
        title, *paragraphs = (random_text(rng, 25) for _ in range(rng.randint(4, 7)))
        body = "".join(f"<p>{text}" for text in paragraphs)
        footer = f"{disclaimer} {rng.randrange(2000)}"
        html = (
            f"<div>{slogan}</div><div><h1>{title}</h1><h2>Summary</h2>{body}"
            f'<div class="x">{promo}</div></div><div>{footer}</div>'
        )
        article = [title, "Summary", *paragraphs]
        return (
            url,
            html,
            "\n".join(article if is_on_site else [slogan, *article, promo, footer]),
        )

    rows = [
        make_page(f"https://User@NEWS.example.com:{n}/a?b=/c", True) for n in range(12)
    ]
    rows += [
        rows[0],
        make_page("http://other.example.com/", False),
        make_page(None, False),
        make_page(None, False),
    ]
    rows += [("http://news.example.com/", html, "") for html in (None, "", "<p> </p>")]
    results = extract_main_text(
        make_pages(spark, rows), broadcast_nodes=broadcast_nodes
    ).collect()
    assert len(results) == len(rows) and {row.nodes for row in results} == {"mine"}
    assert [row.text for row in results] == [row.wanted for row in results]


def test_importance_scores_equal_style_and_text_entropy(spark):
    htmls = [
        "<h1>a</h1><p>same",
        "<h1>b</h1><p>same",
        "<h1>c</h1><p>same<p>",
        "<h1>d</h1><p>same<p>",
    ]
    tree = build_style_tree(
        make_pages(spark, [("//site/", html, "") for html in htmls])
    ).collect()
    body, title, paragraph = map(
        {row.node: row for row in tree}.get, node_keys(Page(htmls[0]), "site")
    )
    assert (body.styles, body.presentation) == (2, pytest.approx(0.5))
    assert (title.content, title.presentation) == pytest.approx((1, 0))
    assert paragraph.content == pytest.approx(1 - math.log(4) / math.log(4 + 3))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple, 1 < 2", "plain & simple, 1 < 2"),
        (
            "<P>a\n <b>b</b>c&nbsp;&#233;<br>d<p title='x>y'>e<!-- <p>f -->",
            "a bc é\nd\ne",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><p>a<script>b',
            "a",
        ),
        (
            "<ul><li>a<li>b</ul></div><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><article></article><footer>f</footer>",
            "",
        ),
        (
            '<form><div class="with-sidebar"><article><header><h1>Title</h1></header><p>Story'
            '<p><a href="/x">a link</a><aside>a</aside><div class="ad-slot">b</div><p hidden>c'
            '<form>d</form></article><section id="comments"><article><p>A far longer comment</article>'
            '</section><ul><li><a href="/">Home</a></ul></div></form>',
            "Title\nStory\na link",
        ),
        (
            f"<div class=top><h1>Title</h1></div><section><p>{'long ' * 99}end</section>"
            "<section><p>short</section><div class=end>small print</div>",
            f"Title\n{'long ' * 99}end\nshort",
        ),
    ],
    ids=[
        "text",
        "inline",
        "unseen",
        "implied ends",
        "deep",
        "no article",
        "hints",
        "sections",
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text
