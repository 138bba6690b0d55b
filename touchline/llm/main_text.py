"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized for links. Content has many dense children, so the element
with the highest sum of child densities is the core of the article. The minimum density on the path from the core to
the body is the threshold: neighboring elements must reach it to be included, and nested containers must reach it to
be retained, unless they contain only prose.

Menus and link lists have near-zero density. However, user comments, notices and sidebars can be as dense as an article,
so a container is down-weighted if its markup identifies it as boilerplate or it follows the text under the headline.
Class and ID names never exclude inline text or a heading.

Each page is processed independently, in linear time and without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.dom import CONTAINER_TAGS, TEXT_BLOCK_TAGS, Element, Page
from touchline.llm.frames import make_batch_udf, text_or_empty

# Tags and ARIA roles of controls and media, whose text is never prose.
_CONTROL_TAGS = set("audio button canvas menu nav object select svg video".split())
_CONTROL_ROLES = set("menu navigation search".split())
# Tags, ARIA roles and class/ID keywords that mark boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form template".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Stop words that only describe position or layout. A boilerplate keyword combined with any other word, as in
# "related-work", is ambiguous.
_LAYOUT_WORDS = set(
    """area article articles bar block body bottom box buttons container content entry item left links list main page
    post posts right section site slot stories text top widget wrap wrapper""".split()
)
# Classes like "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIERS = {"category", "has", "no", "tag", "with"}
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Density multipliers for containers with an ambiguous name, and for those that end after the text under the headline.
AMBIGUOUS_WEIGHT = 0.5
TRAILING_WEIGHT = 1 / 6

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_TAGS = {"dl", "ol", "table", "td", "ul"}
_LINK_LIST_RATIO = 0.6
_PROSE_CHARS_PER_TAG = 30


@dataclass(slots=True)
class ElementMetrics:
    """Text and tag statistics for an element's subtree. `loose_chars` counts characters outside any text block.

    `weight` is the density multiplier derived from the tags and attributes of the element and its ancestors.
    """

    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    loose_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_heading: bool = False
    has_headline: bool = False
    has_main: bool = False
    weight: float = 1.0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and near 0 for links.

    Returns 0 if there is no text. Otherwise, counts are clamped to at least 1.
    """
    if not chars:
        return 0.0
    plain_chars, link_chars, tags, link_tags = (
        max(n, 1) for n in (chars - link_chars, link_chars, tags, link_tags)
    )
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(max(chars / link_chars * tags / link_tags, 1), base)


def _join_and_normalize_text(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


def _tokenize_class_and_id(element: Element) -> list[set[str]]:
    """Return a keyword set for each class and the ID. Inline elements, headings, `th` and `tr` are skipped."""
    if (
        element.block is not element
        or element.tag in _HEADING_TAGS
        or element.tag in ("th", "tr")
    ):
        return []
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _WORD_RE.findall(name)} - _LAYOUT_WORDS
        for name in names
    )
    return [words for words in word_sets if not words & _QUALIFIERS]


def _is_header(element: Element) -> bool:
    return (
        element.tag == "header"
        or bool(element.attributes)
        and {"header"} in _tokenize_class_and_id(element)
    )


def _is_control(element: Element) -> bool:
    return (
        element.tag in _CONTROL_TAGS or element.attributes.get("role") in _CONTROL_ROLES
    )


def _weight_by_name(element: Element) -> float:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return 0
    if not attributes:
        return 1
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return 0
    matches = [
        words for words in _tokenize_class_and_id(element) if words & _BOILERPLATE_WORDS
    ]
    return min(
        (0 if words <= _BOILERPLATE_WORDS else AMBIGUOUS_WEIGHT for words in matches),
        default=1,
    )


def _compute_weight(element: Element, stats: ElementMetrics, page_chars: int) -> float:
    """Return an element's density weight relative to its parent.

    Article wrappers get full weight regardless of name. In headers other than the page header, only headings count.
    """
    if stats.has_main or stats.has_headline and stats.chars > page_chars / 2:
        return 1
    if _is_header(element):
        return float(stats.has_heading and element.parent.tag != "body")
    return (
        float(stats.has_heading)
        if _is_header(element.parent)
        else _weight_by_name(element)
    )


def _find_headline(page: Page) -> Element | None:
    """Among `h1` headings and those found in the page title, return the one least likely to be the site name."""
    boilerplate, texts = set(), defaultdict(list)
    for element in page.elements[1:]:
        is_marked = (
            element.tag == "header"
            or _is_control(element)
            or not _weight_by_name(element)
        )
        is_boilerplate = (
            element.parent in boilerplate
            or is_marked
            and element.parent.tag not in ("article", "main")
        )
        if is_boilerplate and element.tag not in ("article", "main"):
            boilerplate.add(element)
    for text, element in filter(None, page.runs):
        if (
            element.block.tag in ("h1", "h2", "h3")
            and element.attributes.get("href") != "/"
        ):
            texts[element.block].append(text)
    title = _join_and_normalize_text([page.title])
    headings = {
        heading: _join_and_normalize_text(fragments)
        for heading, fragments in texts.items()
    }
    in_title = {
        heading
        for heading, text in headings.items()
        if len(text) > len(title) / 3 and text in title
    }
    candidates = [
        heading for heading in headings if heading.tag == "h1" or heading in in_title
    ]
    return max(
        candidates,
        key=lambda h: (h not in boilerplate, h in in_title, len(headings[h])),
        default=None,
    )


def compute_element_metrics(
    page: Page, headline: Element | None
) -> dict[Element, ElementMetrics]:
    """Compute the counts, weight and density of every element in the page."""
    metrics = {
        e: ElementMetrics(
            has_heading=e.tag in _HEADING_TAGS,
            has_headline=e is headline,
            has_main=e.tag == "main",
        )
        for e in page.elements
    }
    for text, element in filter(None, page.runs):
        metrics[element].own_chars += len(_join_and_normalize_text([text]))
    for element in reversed(page.elements):
        stats = metrics[element]
        stats.chars += stats.own_chars
        stats.loose_chars += (
            0 if element.block.tag in TEXT_BLOCK_TAGS else stats.own_chars
        )
        if element.tag == "a" and "href" in element.attributes:
            stats.link_chars = stats.chars
        if parent_stats := metrics.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.loose_chars += stats.loose_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + (element.tag == "a")
            parent_stats.has_heading |= stats.has_heading
            parent_stats.has_headline |= stats.has_headline
            parent_stats.has_main |= stats.has_main
    body_stats = metrics[page.elements[0]]
    link_ratio = body_stats.link_chars / max(body_stats.chars, 1)
    for element in page.elements:
        stats = metrics[element]
        stats.density = composite_density(
            stats.chars, stats.link_chars, stats.tags, stats.link_tags, link_ratio
        )
        if element.tag != "a":
            # Treat the element's direct text as an additional child.
            stats.density_sum = composite_density(stats.own_chars, 0, 0, 0, link_ratio)
        if parent_stats := metrics.get(element.parent):
            stats.weight = (
                parent_stats.weight
                and parent_stats.weight
                * _compute_weight(element, stats, body_stats.chars)
            )
            stats.density_sum *= stats.weight
            parent_stats.density_sum += stats.weight * stats.density
    return metrics


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_container(element: Element) -> Element:
    """Return the nearest enclosing container. A single paragraph or list can score highest but is not a full article."""
    return next(
        e
        for e in _path_to_body(element)
        if e.tag in CONTAINER_TAGS or e.tag in ("td", "body")
    )


def find_core_element(
    page: Page, metrics: dict[Element, ElementMetrics], headline: Element | None
) -> Element:
    """Return the element with the highest weighted density sum, breaking ties by document order."""
    ends = {
        element: index + metrics[element].tags
        for index, element in enumerate(page.elements)
    }
    content = (
        e for text, e in filter(None, page.runs) if text.strip() and metrics[e].weight
    )
    after_headline = (
        e
        for e in dropwhile(lambda e: e.block is not headline, content)
        if e.block is not headline
    )
    lead_end = next(
        (ends[_find_container(element)] for element in after_headline), len(ends)
    )
    return max(
        page.elements,
        key=lambda e: metrics[e].density_sum
        * (TRAILING_WEIGHT if ends[e] > lead_end else 1),
    )


def _template_signature(element: Element) -> tuple[Element, str, str | None]:
    """Return the (parent, tag, class) key shared by siblings rendered from the same template."""
    return element.parent, element.tag, element.attributes.get("class")


def _find_content_siblings(
    container: Element, metrics: dict[Element, ElementMetrics], threshold: float
) -> list[Element]:
    """Return siblings that continue the article: sections with the same template signature, and standalone paragraphs.

    They are included if one of them reaches the density threshold, or if they are siblings of the headline.
    """
    siblings = [
        e for e in container.parent.children if e is not container and metrics[e].weight
    ]
    under_headline = any(
        metrics[e].has_headline and e.tag not in CONTAINER_TAGS - {"header"}
        for e in siblings
    )
    use_signature = (
        under_headline
        or container.attributes.get("class")
        or container.tag == "section"
    )
    sections = [
        e
        for e in siblings
        if use_signature and _template_signature(e) == _template_signature(container)
    ]
    paragraphs = [
        e
        for e in siblings
        if e.tag in TEXT_BLOCK_TAGS and (under_headline or container.parent.parent)
    ]
    is_dense = any(
        metrics[e].density >= threshold
        for e in sections + [p for p in paragraphs if p.tag == "p"]
    )
    return sections + paragraphs if under_headline or is_dense else []


def _find_content_roots(
    path: list[Element], metrics: dict[Element, ElementMetrics], threshold: float
) -> set[Element]:
    """Return the core's container and other candidate content roots, given the path from the core to the body.

    All roots are still subject to the threshold. Sections of one `<article>` need not share a template signature, and
    the search does not extend beyond the headline's container.
    """
    containers = [
        e
        for e in path[:-1]
        if e.tag in CONTAINER_TAGS or e.tag == "td" and metrics[e].has_headline
    ]
    roots = {containers[0] if containers else path[-1]}
    article_depth = next(
        (
            depth
            for depth, container in enumerate(containers)
            if container.tag == "article"
        ),
        0,
    )
    for depth, container in enumerate(containers):
        if depth < article_depth:
            roots.add(containers[depth + 1])
        elif metrics[container].has_headline or container.tag == "article":
            break
        else:
            roots.update(_find_content_siblings(container, metrics, threshold))
    return roots


def _is_prose(
    container: Element,
    stats: ElementMetrics,
    is_ambiguous: bool,
    matches_dense_sibling: bool,
) -> bool:
    """Return whether a low-density container is just short content, such as a section, table or a few paragraphs."""
    if stats.link_chars > _LINK_LIST_RATIO * stats.chars:
        return False
    if stats.has_heading and (_is_header(container) or not stats.loose_chars):
        return True
    is_prose = stats.chars - stats.link_chars >= _PROSE_CHARS_PER_TAG * max(
        stats.tags, 1
    )
    is_plain = not stats.link_tags and (matches_dense_sibling or not stats.loose_chars)
    return (
        is_prose and is_plain
        if is_ambiguous
        else is_prose or is_plain or container.tag in _LIST_TAGS
    )


def _select_content_elements(page: Page) -> set[Element]:
    """Return the elements whose direct text belongs to the article."""
    headline = _find_headline(page)
    metrics = compute_element_metrics(page, headline)
    path = list(_path_to_body(find_core_element(page, metrics, headline)))
    threshold = min(metrics[element].density for element in path)
    dense_signatures = {
        _template_signature(e)
        for e in page.elements
        if e.tag in CONTAINER_TAGS and metrics[e].density >= threshold
    }

    def should_keep(element: Element, stats: ElementMetrics) -> bool:
        if not stats.weight or _is_control(element):
            return False
        if stats.has_headline or not (
            element.tag in CONTAINER_TAGS
            or element.tag in _LIST_TAGS
            and stats.link_tags > 1
        ):
            return True
        weight = stats.weight / metrics[element.parent].weight
        is_dense = (
            stats.density * (1 if element in on_path else weight) >= threshold
            and stats.density > 0
        )
        return is_dense or _is_prose(
            element, stats, weight < 1, _template_signature(element) in dense_signatures
        )

    on_path = set(path)
    roots = {headline, *_find_content_roots(path, metrics, threshold)}
    selected = set()
    for element in page.elements:
        if (element in roots or element.parent in selected) and should_keep(
            element, metrics[element]
        ):
            selected.add(element)
    return selected


def main_text(markup: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    page = Page(markup.removeprefix("\ufeff"))
    selected = _select_content_elements(page)
    blocks = (runs for is_text, runs in groupby(page.runs, bool) if is_text)
    lines = (
        _join_and_normalize_text(text for text, element in runs if element in selected)
        for runs in blocks
    )
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column by applying `main_text` to the full `html` of each page.

    The text is empty if `html` is null or contains only boilerplate. Ties between cores are broken by document order.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(main_text, batch.to_pylist())), pa.string())

    return pages.withColumn(
        "text", make_batch_udf(pages, lambda: extract, "string")(text_or_empty("html"))
    )
