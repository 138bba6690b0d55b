"""Taking HTML apart with built-in string and array functions.

Tag names may be in any case and attribute values in either kind of quotes or none. Broken markup gives some result
and never an error. The patterns' loops are possessive, so they neither backtrack nor recurse on long pages.
Elements are located by their place among the tags, at any depth, and only those that are asked for are copied.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from touchline.functions.arrays import bind, count_below
from touchline.functions.entities import decode_entities

_TAG_NAME_BOUNDARY = r"(?=[\s/>])"
# From a tag's name to its ">", passing over any ">" in a quoted value.
_REST_OF_TAG = r"""[^<>=]*(?:>|(?:=\s*(?:"[^"]*"|'[^']*')?[^<>=]*)*+>)"""
_ANY_TAG = rf"<[/!?]?[a-zA-Z]{_REST_OF_TAG}"
_ANY_ATTRIBUTE = r"""[\s/]*+[^\s<>=/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))?+"""

# The elements that HTML defines to have no end tag, and those that hold nothing but rows or cells.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_TABLE_STRUCTURE_TAGS = "thead|tbody|tfoot|tr"

# The elements whose end tag may be left out: items end with the next item or their list, paragraphs with any block.
_ITEM_TAGS = "caption|dd|dt|li|td|th"
_LIST_TAGS = "dl|menu|ol|table|ul"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|details|dialog|div|fieldset|figcaption|figure|footer|form|h[1-6]|header|"
    f"hgroup|hr|html|main|nav|p|pre|search|section|{_ITEM_TAGS}|{_LIST_TAGS}|{_TABLE_STRUCTURE_TAGS}"
)
_NON_PARENT_TAGS = "colgroup|optgroup|option|rp|rt"


def visible(html: Column) -> Column:
    """The markup without comments and scripts."""
    return regexp_replace(
        html,
        rf"(?s)<(?:!--.*?(?:-->|\z)|(?i:script{_TAG_NAME_BOUNDARY}.*?(?:</script\s*>|\z)))",
        "",
    )


def _collapse_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"(?U)\s+", " ")


def _finished(words: Column) -> Column:
    """Decode and trim single-spaced text. Entities may stand for blanks, so decoded text is spaced once more."""
    decoded = when(
        words.contains("&"), _collapse_whitespace(decode_entities(words))
    ).otherwise(words)
    return bind(trim(decoded), lambda trimmed: when(trimmed != "", trimmed))


def text(html: Column) -> Column:
    """What a reader sees: no tags, entities decoded, white space reduced to single blanks, and null if empty."""
    return bind(_collapse_whitespace(regexp_replace(html, _ANY_TAG, "")), _finished)


def cell_texts(row: Column) -> Column:
    """The `text` of each cell of a table row."""
    # The tags go in one pass over the row. Of a cell's start tag it leaves "<t", which cannot occur in text.
    marked = regexp_replace(
        row, rf"(<[tT])[hdHD]{_TAG_NAME_BOUNDARY}{_REST_OF_TAG}|{_ANY_TAG}", "$1"
    )
    cells = F.slice(split(_collapse_whitespace(marked), "<[tT]"), 2, 2**30)
    return transform(cells, _finished)


def start_tag_pattern(tag: str, attribute: str, holding: str = "") -> str:
    """A pattern for a start tag whose `attribute` contains the pattern `holding`; group 1 is the whole value."""
    value = "|".join(
        rf"{opening}{inside}*?{holding}{inside}*+"
        for opening, inside in (
            ('(?<=")', '[^"]'),
            ("(?<=')", "[^']"),
            ("""(?<!["'])""", r"[^\s>]"),
        )
    )
    name = rf"[\s/]*+(?i:{attribute})\s*+=\s*+"
    return (
        rf"""<(?i:{tag})(?=\s)(?:(?!{name}){_ANY_ATTRIBUTE})*+{name}["']?+({value})"""
    )


def extract_hrefs(html: Column, containing: str = "") -> Column:
    """The address of each link whose `href` contains the given text, as written in the markup."""
    return regexp_extract_all(
        html, lit(start_tag_pattern("a", "href", re.escape(containing))), 1
    )


def first_href(html: Column, containing: str = "") -> Column:
    return get(extract_hrefs(html, containing), 0)


def _flat_element_pattern(tag: str, ended_by: str) -> str:
    return rf"<(?i:{tag}){_TAG_NAME_BOUNDARY}[^<]*(?:<(?!/?(?i:{ended_by}){_TAG_NAME_BOUNDARY})[^<]*)*+"


def flat_elements(html: Column, tag: str) -> Column:
    """Each element of a kind that does not nest, such as rows and links. End tags may be missing."""
    return regexp_extract_all(html, lit(_flat_element_pattern(tag, tag)), 0)


def header_rows(table: Column) -> Column:
    """The rows of a table's first `thead`."""
    return flat_elements(
        regexp_extract(table, _flat_element_pattern("thead", "thead|tbody|tfoot"), 0),
        "tr",
    )


def body_rows(table: Column) -> Column:
    """The rows of all `tbody` elements of a table."""
    bodies = regexp_extract_all(
        table, lit(_flat_element_pattern("tbody", "tbody|tfoot")), 0
    )
    return flat_elements(array_join(bodies, ""), "tr")


def _nesting_depths(pieces: Column) -> Column:
    """The number of open elements in each piece.

    Arrays have no running sum, but if the k-th start tag is the n-th tag, then n - k end tags came before it.
    """

    def tags(ends: bool, depth: Callable[[Column, Column], Column]) -> Column:
        numbers = transform(
            pieces, lambda piece, n: when(((n > 0) & piece.startswith("/")) == ends, n)
        )
        return transform(
            array_compact(numbers),
            lambda n, k: struct(n.alias("n"), depth(n, k).alias("depth")),
        )

    return sort_array(
        concat(
            tags(False, lambda n, k: 2 * k - n),
            tags(True, lambda n, k: n - 2 * (k + 1)),
        )
    ).depth


class _TagIndex(NamedTuple):
    """Markup cut at the "<" of some tags. Piece 0 is what precedes them, and an element is the number of its start.

    `by_depth` holds each piece's `_key`, sorted, so that the nearest piece of some depth is found by binary search.
    """

    pieces: Column
    depths: Column
    by_depth: Column

    def starts(self, start_tag: str) -> Column:
        """The elements whose start tag begins with the pattern `start_tag`."""
        opening = r"\A(?!/)" + start_tag.removeprefix("<")
        return array_compact(
            transform(
                self.pieces, lambda piece, n: when((n > 0) & piece.rlike(opening), n)
            )
        )

    def _nearest(self, depth: Column, place: Column, before: bool) -> Column:
        key = get(
            self.by_depth,
            count_below(self.by_depth, _depth_position_key(depth, place)) - int(before),
        )
        return bind(
            key - _depth_position_key(depth, lit(0)),
            lambda n: when(n.between(0, size(self.pieces)), n.cast("int")),
        )

    def end(self, element: Column) -> Column:
        """The number of an element's end tag; null if it has none."""
        return self._nearest(self.depths[element] - 1, element, before=False)

    def parent(self, element: Column) -> Column:
        """The element around another, or 0, which stands for all the markup."""
        return coalesce(
            self._nearest(self.depths[element] - 2, element, before=True) + 1, lit(0)
        )

    def markup(self, element: Column, if_never_closed: Column | None = None) -> Column:
        """An element up to its end tag or, without one, up to the piece `if_never_closed` or the very end."""
        end = coalesce(self.end(element), lit(if_never_closed), size(self.pieces))
        content = array_join(F.slice(self.pieces, element + 1, end - element), "<")
        return concat(when(element > 0, "<").otherwise(""), content)


def _depth_position_key(depth: Column, place: Column) -> Column:
    return depth.cast("bigint") * 2**32 + place


def _bind_tag_index(
    html: Column, tags: str, body: Callable[[_TagIndex], Column]
) -> Column:
    """`body` of the outline that the `tags` give the markup."""

    def with_depths(pieces: Column, depths: Column) -> Column:
        return bind(
            sort_array(transform(depths, _depth_position_key)),
            lambda keys: body(_TagIndex(pieces, depths, keys)),
        )

    self_closing = rf"{_REST_OF_TAG}(?<=[\s\"']/>)"
    cut = split(html, rf"<(?=/?(?i:{tags}){_TAG_NAME_BOUNDARY})(?!(?!/){self_closing})")
    return bind(
        cut,
        lambda pieces: bind(
            _nesting_depths(pieces), lambda depths: with_depths(pieces, depths)
        ),
    )


def _close_optional_tags(html: Column) -> Column:
    """Close all paragraphs, and wrap each list item or cell in an `item` element that needs no end tag of theirs."""
    block = rf"/?(?i:{_BLOCK_TAGS}){_TAG_NAME_BOUNDARY}"
    repairs = {
        rf"<[pP]{_TAG_NAME_BOUNDARY}[^<]*+(?:<(?!{block})[^<]*+)*+(?!</[pP]{_TAG_NAME_BOUNDARY})": "$0</p>",
        rf"<(?i:{_ITEM_TAGS}){_TAG_NAME_BOUNDARY}": "</item><item>$0",
        rf"<(?i:{_LIST_TAGS}){_TAG_NAME_BOUNDARY}{_REST_OF_TAG}": "$0<item>",
        rf"</(?i:{_LIST_TAGS}){_TAG_NAME_BOUNDARY}": "</item>$0",
    }
    for pattern, replacement in repairs.items():
        html = regexp_replace(html, pattern, replacement)
    return html


def first_element(html: Column, tag: str, start_tag: str = "<") -> Column:
    """The first `tag` element, optionally the first with `start_tag`, with all that it contains; null without one."""
    return _bind_tag_index(
        html,
        tag,
        lambda outline: bind(get(outline.starts(start_tag), 0), outline.markup),
    )


def _filter_outermost(outline: _TagIndex, elements: Column) -> Column:
    """Those of the `elements` that start after all earlier ones have ended."""
    ends = sort_array(
        transform(
            elements,
            lambda element: coalesce(outline.end(element), size(outline.pieces)),
        )
    )
    return bind(
        ends,
        lambda ended: F.filter(
            elements, lambda element, n: count_below(ended, element) == n
        ),
    )


def outermost_elements(html: Column, tag: str) -> Column:
    """Each `tag` element that is not inside another, with all that it contains."""

    def find(outline: _TagIndex) -> Column:
        outermost = bind(outline.starts("<"), partial(_filter_outermost, outline))
        return transform(outermost, lambda element: outline.markup(element))

    return _bind_tag_index(html, tag, find)


def elements_with_parents(
    html: Column,
    tag: str,
    describe: Callable[[Column], Column],
    describe_parent: Callable[[Column], Column],
    outermost: bool = False,
) -> Column:
    """A struct of `own` and `parent` for each `tag` element, or each outermost one, that `describe` gives a value.

    A parent is described once, however many of these elements it has. An element that is never closed ends where the
    next one starts.
    """

    def described(outline: _TagIndex, elements: Column) -> Column:
        def one(element: Column, n: Column) -> Column:
            own = bind(
                outline.markup(element, if_never_closed=get(elements, n + 1)), describe
            )
            return struct(own.alias("own"), outline.parent(element).alias("parent"))

        return F.filter(transform(elements, one), lambda found: found.own.isNotNull())

    def joined(outline: _TagIndex, found: Column, parents: Column) -> Column:
        def one(element: Column, descriptions: Column) -> Column:
            return element.withField(
                "parent", descriptions[count_below(parents, element.parent)]
            )

        descriptions = transform(
            parents, lambda parent: bind(outline.markup(parent), describe_parent)
        )
        return bind(
            descriptions,
            lambda once: transform(found, lambda element: one(element, once)),
        )

    def find(outline: _TagIndex) -> Column:
        starts = outline.starts(f"<(?i:{tag}){_TAG_NAME_BOUNDARY}")
        if outermost:
            starts = bind(starts, partial(_filter_outermost, outline))
        return bind(
            bind(starts, partial(described, outline)),
            lambda found: bind(
                sort_array(array_distinct(found.parent)),
                partial(joined, outline, found),
            ),
        )

    uncounted = "|".join(
        [_TABLE_STRUCTURE_TAGS, _VOID_ELEMENTS, _ITEM_TAGS, _NON_PARENT_TAGS]
    )
    return _bind_tag_index(
        _close_optional_tags(html),
        rf"(?!(?:{uncounted}){_TAG_NAME_BOUNDARY})[a-z][^\s/>]*+(?!/>)",
        find,
    )


def flatten_nested_tables(table: Column) -> Column:
    """A table in which tables inside cells have lost their rows and cells, but not their text and links."""
    structure = (
        rf"</?(?i:{_TABLE_STRUCTURE_TAGS}|th|td){_TAG_NAME_BOUNDARY}{_REST_OF_TAG}"
    )

    def cleaned(piece: Column, depth: Column) -> Column:
        return when(depth > 1, regexp_replace(piece, structure, "")).otherwise(piece)

    def flatten(outline: _TagIndex) -> Column:
        return array_join(zip_with(outline.pieces, outline.depths, cleaned), "<")

    def flatten_if_nested(whole: Column) -> Column:
        is_nested = regexp_count(whole, lit("<(?i:table)")) > 1
        return when(is_nested, _bind_tag_index(whole, "table", flatten)).otherwise(
            whole
        )

    return bind(table, flatten_if_nested)
