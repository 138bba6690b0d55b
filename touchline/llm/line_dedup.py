"""Removing lines that recur across documents with other details filled in, with built-in functions only.

Lines are parsed as a log parser with a tree of fixed depth does (He et al., "Drain", 2017):

1. Tokens with a digit, and addresses, are known to vary and are masked.
2. The number of tokens and the leading tokens lead to a *leaf*. Where too few texts take that way, the first of these
   tokens is taken for a variable: the line goes to the wildcard child, and on from there by its next tokens.
3. Within its leaf, a line joins the most frequent line that it resembles, its *head*. Tokens in which the lines of such
   a group differ are the variables of the group's *template*.

Unlike in a log parser, the order of the lines does not matter; `line_heads` finds the heads. Only the distinct lines of
busy leaves are taken apart into tokens. Until then a line travels as a few hashes. The texts are shuffled twice, to
meet the numbers of these lines and of the dropped ones, and the first shuffle is freed before the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline_outer,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.arrays import bind
from touchline.llm.frames import text_or_empty
from touchline.llm.line_heads import compare, find_heads, select_shapes
from touchline.operators.joins import broadcast_if_small, union_all, unique_column_name
from touchline.sources.scratch import materialize_compact, stored_meanwhile

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*+"
_SALTS_PER_TEMPLATE = 32


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How lines are grouped, and when a group is boilerplate.

    Lines of a template have `leading_tokens` equal tokens after at most as many wildcards, and the share `similarity`
    of their tokens equals their head's. A template recurs if `min_docs` different texts have it. Exact copies of a
    document thus count once, and are left to the deduplication of documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_docs: int = 3

    def __post_init__(self):
        if not (self.leading_tokens >= 0 and 0 < self.similarity <= 1):
            raise ValueError(
                "leading_tokens must not be negative, and similarity be in (0, 1]"
            )


def _mask_variables(line: Column) -> Column:
    """A line's tokens with a blank between. If masking would leave no letter, as among figures, nothing is masked."""
    spaced = regexp_replace(line, r"\s+", " ")
    masked = regexp_replace(spaced, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    # Most lines are plain prose, and looking is much cheaper than replacing.
    is_plain = ~(
        line.rlike(r"[0-9@\t-\r]") | line.contains("://") | line.contains("  ")
    )
    return trim(
        when(is_plain, line).when(masked.rlike(r"\pL"), masked).otherwise(spaced)
    )


def _document() -> Column:
    """What tells documents apart, even where ids are null or repeated."""
    return struct("doc_id", xxhash64("text").alias("content"))


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each line that is not blank, with its hash once masked as `shape`, and its `ways` by number of wildcards."""
    n_blanks = octet_length("masked") - octet_length(replace("masked", lit(" ")))
    leading = split(substring_index("masked", " ", 2 * tree.leading_tokens), " ")
    depths = range(tree.leading_tokens + 1)
    ways = array(
        *[
            xxhash64("n_blanks", lit(n), F.slice("leading", n + 1, tree.leading_tokens))
            for n in depths
        ]
    )
    return (
        docs.select(_document().alias("document"), split("text", "\n").alias("lines"))
        .select("document", posexplode_outer("lines").alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .select("document", "line_no", _mask_variables(col("line")).alias("masked"))
        .withColumns({"n_blanks": n_blanks, "leading": leading})
        .select(
            "document", "line_no", xxhash64("masked").alias("shape"), ways.alias("ways")
        )
    )


def _explode_tree_paths(lines: DataFrame) -> DataFrame:
    return lines.select(
        "document.*", "line_no", "shape", posexplode("ways").alias("depth", "leaf")
    )


def _find_frequent_leaves(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each `leaf` to which the lines of enough different texts have a way."""
    counted = (
        _explode_tree_paths(lines)
        .groupBy("leaf")
        .agg(count_distinct("content").alias("n_docs"))
    )
    return counted.filter(col("n_docs") >= tree.min_docs).select("leaf")


def _assign_shapes_to_leaves(
    lines: DataFrame, busy: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Each `shape` that has a busy way, with the first such as `leaf`, its `n` lines, and where one of these is."""
    # All lines of a shape have the same ways, so each busy one counts them all.
    n_lines = array_max(
        array(
            *[
                count_if(col("depth") == depth)
                for depth in range(tree.leading_tokens + 1)
            ]
        )
    )
    example = struct(
        min_by("doc_id", "content").alias("doc_id"), F.min("content").alias("content")
    )
    return (
        _explode_tree_paths(lines)
        .join(broadcast_if_small(busy), "leaf", "left_semi")
        .groupBy("shape")
        .agg(
            min_by("leaf", "depth").alias("leaf"),
            n_lines.alias("n"),
            example.alias("document"),
            min_by("line_no", "content").alias("line_no"),
        )
    )


def _group_by_example_document(shapes: DataFrame) -> DataFrame:
    """For each `document`, the shapes whose tokens are `wanted` from it."""
    return shapes.groupBy("document").agg(
        collect_list(struct("line_no", "leaf", "shape", "n")).alias("wanted")
    )


def _with_token_hashes(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The `wanted` shapes with the `hashes` of their tokens. A repeated row of `docs` repeats its shapes."""

    def picked(lines: Column) -> Column:
        return transform(
            "wanted", lambda shape: shape.withField("line", get(lines, shape.line_no))
        )

    return (
        docs.select(_document().alias("document"), "text")
        .join(wanted.hint("shuffle_hash"), "document")
        .select(inline_outer(bind(split("text", "\n"), picked)))
        .withColumn(
            "hashes",
            transform(
                split(_mask_variables(col("line")), " "), lambda token: F.hash(token)
            ),
        )
        .select("leaf", "shape", "n", "hashes")
    )


def _find_recurring_candidates(
    shapes: DataFrame, heads: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """The `head` of each `shape` that is frequent by itself or has to do with another. That may be the shape itself."""
    frequent = shapes.filter(col("n") >= tree.min_docs).select("shape")
    involved = union_all([heads, heads.select(col("head").alias("shape")), frequent])
    return involved.groupBy("shape").agg(coalesce(F.max("head"), "shape").alias("head"))


def _aggregate_templates(members: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each recurring template's `head`, its `n_docs`, and where its `first` line is."""
    return (
        members.groupBy("head", col("document.content").alias("content"))
        .agg(F.min(struct("document", "line_no")).alias("first"))
        .groupBy("head", pmod("content", lit(_SALTS_PER_TEMPLATE)))
        .agg(count("*").alias("n_docs"), F.min("first").alias("first"))
        .groupBy("head")
        .agg(F.sum("n_docs").alias("n_docs"), F.min("first").alias("first"))
        .filter(col("n_docs") >= tree.min_docs)
    )


@contextmanager
def _mine_templates(
    docs: DataFrame, tree: TemplateTreeConfig
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """The lines that may recur, each with its `shape` and `head`, the recurring templates by head, and the shapes.

    All are removed after the block.
    """
    with ExitStack() as steps:

        def stored(rows: DataFrame) -> DataFrame:
            return steps.enter_context(stored_meanwhile(rows))

        lines = stored(_parse_lines(docs, tree))
        placed = stored(
            _assign_shapes_to_leaves(
                lines, stored(_find_frequent_leaves(lines, tree)), tree
            )
        )
        shapes = stored(
            _with_token_hashes(stored(_group_by_example_document(placed)), docs)
        )
        heads = stored(
            _find_recurring_candidates(
                placed, find_heads(shapes, tree.similarity), tree
            )
        )
        members = stored(lines.drop("ways").join(broadcast_if_small(heads), "shape"))
        yield members, stored(_aggregate_templates(members, tree)), shapes


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """What `drop_recurring_lines` drops: each `template`, with `WILDCARD` for its variables, and its `n_docs`.

    Null and blank texts have no lines, repeated rows count once, and an empty table has no templates. Only `doc_id` and
    `text` are read, and the id may be null.
    """

    def shown(tokens: Column) -> Column:
        variables = coalesce("variables", array())
        constants = array_except(sequence(lit(0), size(tokens) - 1), variables)
        placed = concat(
            transform(
                constants, lambda n: struct(n.alias("place"), tokens[n].alias("token"))
            ),
            transform(
                variables,
                lambda n: struct(n.alias("place"), lit(WILDCARD).alias("token")),
            ),
        )
        return array_join(sort_array(placed)["token"], " ")

    examples = docs.select(_document().alias("document"), "text").select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    with _mine_templates(docs, tree) as (members, templates, shapes):
        pairs = materialize_compact(
            members.filter("shape != head").select("shape", "head").distinct()
        )
        shapes = select_shapes(
            shapes, pairs.select(explode(array("shape", "head")).alias("shape"))
        )
        templates = materialize_compact(templates)
    variables = (
        compare(pairs, shapes)
        .select("head", explode("differences").alias("place"))
        .groupBy("head")
        .agg(collect_set("place").alias("variables"))
    )
    return (
        templates.select("head", "n_docs", "first.*")
        .join(examples, ["document", "line_no"])
        .join(variables, "head", "left")
        .select(
            "head",
            bind(split(_mask_variables(col("line")), " "), shown).alias("template"),
            "n_docs",
        )
        .distinct()
        .drop("head")
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Take the lines of recurring templates out of `text`, and optionally add their number as the column `count_as`.

    With `keep_first`, a template stays in the document with the smallest `doc_id` and in its exact copies, so that a
    text that exists in many versions is not lost altogether. All rows stay, even if nothing is left of their text.
    Blank lines and null texts are never changed, and repeated rows are all changed alike.
    """
    document = unique_column_name(docs, "_document")
    numbers = unique_column_name(docs, "_line_numbers")
    with _mine_templates(docs, tree) as (members, templates, _):
        firsts = templates.select(
            "head", col("first.document.content").alias("first_content")
        )
        dropped = members.join(broadcast_if_small(firsts), "head")
        if keep_first:
            dropped = dropped.filter("document.content != first_content")
        by_document = dropped.groupBy(col("document").alias(document)).agg(
            collect_set("line_no").alias(numbers)
        )
        by_document = materialize_compact(by_document)

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    shortened = when(
        col(numbers).isNotNull(), bind(split(text_or_empty(), "\n"), remaining)
    )
    counted = {count_as: zeroifnull(array_size(numbers))} if count_as else {}
    # The line numbers grow with the corpus, so they are never broadcast. Stored, they let adaptive execution split a
    # hot document, and a hash join spares sorting the texts.
    return (
        docs.join(
            by_document.hint("shuffle_hash"), _document() == col(document), "left"
        )
        .withColumns({"text": coalesce(shortened, "text"), **counted})
        .drop(document, numbers)
    )
