"""The pages and reader comments in this module are synthetic test data."""

import html
import math
import re
import time
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    plan,
    with_conflicting_columns,
)
from touchline.llm.dom import Page
from touchline.llm.main_text import (
    composite_density,
    find_core_element,
    extract_main_text,
    main_text,
    compute_element_metrics,
)

FIRST_PARAGRAPH = (
    "The river rose for three days before the bridge was closed, and the council met twice. "
    * 3
    + "Then it fell."
)
SECOND_PARAGRAPH = (
    "Engineers will inspect the piers next week and hope to reopen one lane by next month. "
    * 2
    + "Or not."
)
HEADLINE = "<h1>Bridge closed</h1>"
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Bridge closed\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = (
    "<p>I have crossed that bridge every day for years and have a great deal to say about it.</p>"
    * 30
)
HTML_FRAGMENTS = '< > </ <p> </p> <a <td> <tr> <li> <div </div> <h1> </a> <b> </body> = " / & # x'.split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}"
    f"<p>By us</p></header>{PARAGRAPHS}<aside>Read on</aside><footer>Filed under news</footer></article>"
    f"<section id=comments><article>{COMMENTS}</article></section></main><footer>Imprint</footer>",
    "named divs": f'<div class="cookieNotice">{SECOND_PARAGRAPH}</div><div class="page has-sidebar"><div class=post>{HEADLINE}'
    f'<div class=entry>{PARAGRAPHS}<div class="ad-slot">Buy</div></div></div><div class=sidebar>{FIRST_PARAGRAPH}</div>'
    f'<div class="comment-list">{COMMENTS}</div></div>',
    "bare divs": f"<div>{LINKS}</div><div><div>{HEADLINE}{PARAGRAPHS}<div>{LINKS}</div></div><div>{LINKS}</div></div>"
    "<div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{PARAGRAPHS}<tr><td>All rights reserved</table>",
    "in parts": f"<div>{LINKS}</div><div>{HEADLINE}<div class=part><p>{FIRST_PARAGRAPH}<p>Short.</div>"
    f"<div><a href=/shop>Buy now</a></div><div class=part><p>{SECOND_PARAGRAPH}</div></div>",
    "inside a form": f"<form><div>{LINKS}</div><div>{HEADLINE}{PARAGRAPHS}<form>Name <input></form></div></form>",
    "line breaks": f"<div>{LINKS}</div><div>{HEADLINE}{FIRST_PARAGRAPH}<br><br>Short.<br>{SECOND_PARAGRAPH}</div><div>Imprint</div>",
    "no container": f"<nav>{LINKS}</nav>{HEADLINE}{PARAGRAPHS}<p hidden>x<p style='display: none'>y",
    "long quote": f"<div>{HEADLINE}<blockquote><p>{FIRST_PARAGRAPH}</p></blockquote><p>Short.</p><ul><li>{SECOND_PARAGRAPH}</ul></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "story",
    ["<div>{}{}</div>", "{}<article>{}</article>", "<div>{}<div>{}</div></div>"],
)
def test_title_match_selects_article_over_longer_unmarked_comments(story):
    header = "<title>Bridge closed | The Daily News</title><div><h1>News</h1></div>"
    comments = f"<div class=x><p>{SECOND_PARAGRAPH}</p></div>" * 8
    assert (
        main_text(
            f"{header}{story.format('<h2>Bridge closed</h2>', PARAGRAPHS)}<div>{comments}</div>"
        )
        == ARTICLE
    )


ARTICLE_PARTS = {
    '<p>It closed at <span class="share-price">42 dollars</span> today.</p>': "It closed at 42 dollars today.",
    '<p>No <span class="ad">ad</span> here.</p>': "No ad here.",
    f'<section id="related-work"><h2>Earlier work</h2><p>{SECOND_PARAGRAPH}</p></section>': f"Earlier work\n{SECOND_PARAGRAPH}",
    f'<section id="related-work"><p>{SECOND_PARAGRAPH}</p></section>': SECOND_PARAGRAPH,
    '<h2 class="section-header">Costs</h2>': "Costs",
    '<div class="section-header"><h2>Costs</h2><span>2 minutes</span></div>': "Costs",
    "<section><header><h2>Costs</h2></header><p>High.</p></section>": "Costs\nHigh.",
    "<div><p>Brief.</p></div>": "Brief.",
    "<div><table><tr><td>1<td>2<tr><td>3<td>4</table></div>": "1\n2\n3\n4",
    "<div><span>Sale</span> <b>today</b> <img src=x><a href=/shop>Buy now</a></div>": None,
    "<div><p>Advertisement</p><p><a href=/shop>Buy</a> now</p></div>": None,
    "<div><b>Half</b> <i>price</i> <span>now</span></div>": None,
    f'<div class="advert">{SECOND_PARAGRAPH}</div>': None,
}


@pytest.mark.parametrize("part", ARTICLE_PARTS, ids=range(len(ARTICLE_PARTS)))
@pytest.mark.parametrize(
    "frame",
    ["<article>{}</article>", f"<div>{LINKS}</div><div>{{}}</div><footer>Imprint"],
)
def test_keeps_article_text_despite_misleading_attributes_and_drops_boilerplate(
    frame, part
):
    expected = filter(
        None, ["Bridge closed", FIRST_PARAGRAPH, ARTICLE_PARTS[part], FIRST_PARAGRAPH]
    )
    assert main_text(
        frame.format(
            f"{HEADLINE}<p>{FIRST_PARAGRAPH}</p>{part}<p>{FIRST_PARAGRAPH}</p>"
        )
    ) == "\n".join(expected)


@pytest.mark.parametrize(
    "page",
    [
        "<article><div><header>{}</header></div>{}</article>",
        "<main><header>{}</header>{}",
    ],
)
def test_extracts_headline_from_header_at_any_depth(page):
    assert main_text(page.format(HEADLINE, PARAGRAPHS)) == ARTICLE


def test_core_element_ties_break_by_document_order():
    containers = [
        f"<div><div>{f'<p>{letter * 200}</p>' * 5}</div></div>" for letter in "ab"
    ]
    assert set(main_text("".join(containers))) == {"a", "\n"}


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = (
        """<article><P title="a>b">Modri&cacute; &amp;amp; <b>bo</i>ld&nbsp;&#x1F600;\n 1 < 2<p>
        <script>document.write("</p><p>no")</script><!-- <p>no --><style>p{}</style>a <a href=x>link</a>.</div>
        <pre>code <span class="comment"># kept</span></pre>&#"""
        + "0" * 5000
        + "65;<p class='"
    )
    assert main_text(page) == "Modrić &amp; bold 😀 1 < 2\na link.\ncode # kept\nA"


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 20, 4, 2, 0.3) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, base)
    )
    assert (
        composite_density(100, 100, 4, 4, 0.3)
        == composite_density(0, 0, 4, 0, 0.3)
        == 0
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x",
        "<li>x",
        "<p><b>x",
        "</p>x",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<",
    ],
)
def test_repeated_unclosed_markup_takes_linear_time(piece):
    start = time.process_time()
    text = main_text(piece * 30_000)
    assert time.process_time() - start < 5
    assert piece == "<div>x" or text.count("x") == piece.count("x") * 30_000


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_arbitrary_markup_yields_normalised_nonempty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def expected_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def strip_semantic_markup(markup):
    return re.sub(r"(</?)(?:article|nav|footer|div)\b[^>]*", r"\1div", markup)


def test_density_alone_finds_articles_without_semantic_markup(sample_rows):
    assert (
        mean(
            main_text(strip_semantic_markup(page["html"]))
            == expected_article_text(page)
            for page in sample_rows("pages")
        )
        > 0.9
    )


def test_core_element_matches_recursive_reference(sample_rows):
    def count_subtree(element):
        """Return the character, link character, descendant tag and descendant link counts."""
        child_counts = [
            (*count_subtree(child), child.tag == "a") for child in element.children
        ]
        chars = count_direct_chars(element) + sum(row[0] for row in child_counts)
        link_chars = (
            chars if element.tag == "a" else sum(row[1] for row in child_counts)
        )
        return (
            chars,
            link_chars,
            sum(row[2] + 1 for row in child_counts),
            sum(row[3] + row[4] for row in child_counts),
        )

    def count_direct_chars(element):
        return sum(
            len(" ".join(run[0].split()))
            for run in page.runs
            if run and run[1] is element
        )

    def density(chars, link_chars=0, tags=0, links=0):
        base = math.log(
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + body_counts[1] / body_counts[0] * chars
            + math.e
        )
        return chars and chars / (tags or 1) * math.log(
            chars / (link_chars or 1) * (tags or 1) / (links or 1), base
        )

    def density_sum(element):
        direct_density = (
            0 if element.tag == "a" else density(count_direct_chars(element))
        )
        return direct_density + sum(
            density(*count_subtree(child)) for child in element.children
        )

    for markup in [
        LAYOUTS["bare divs"],
        LAYOUTS["table"],
        *[page["html"] for page in sample_rows("pages")[:100]],
    ]:
        page = Page(strip_semantic_markup(markup))
        body_counts = count_subtree(page.elements[0])
        assert find_core_element(
            page, compute_element_metrics(page, None), None
        ) is max(page.elements, key=density_sum)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, PARAGRAPHS * 3000),
        (5, "plain"),
        (5, "plain"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string"), "text"
    )
    result = extract_main_text(pages)
    actual = result.collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH] * 3000),
        "plain",
        "plain",
    ]
    assert_conflicting_columns_preserved(actual)
    assert "Exchange" not in plan(result)
    assert extract_main_text(pages.limit(0)).collect() == []
