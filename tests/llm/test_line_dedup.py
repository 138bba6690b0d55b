import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    plan,
    with_conflicting_columns,
)
from tests.support.disk import shuffle_files, total_size
from touchline.llm import line_heads
from touchline.llm.line_dedup import drop_recurring_lines, find_recurring_templates
from touchline.operators import joins

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_removes_templated_lines_and_preserves_other_lines(
    spark, prose, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    passage, line_in_two_docs = prose(62), prose(10)
    content = [
        [
            f"Posted by {prose(5)}",
            "",
            f"{i} {i + 1}",
            prose(30),
            *[line_in_two_docs] * 3 * (i < 2),
        ]
        for i in range(6)
    ]
    boilerplate = [
        [
            f"Posted by {name} in the news section",
            f"Posted by our staff for {name} today",
            f"  Page {i}\tof  {i * 7}\r",
            f"{passage} says {name}",
        ]
        for i, name in enumerate(NAMES)
    ]
    docs = make_documents_df(
        spark,
        [
            "\n".join([*extra[:2], *lines, *extra[2:]])
            for lines, extra in zip(content, boilerplate)
        ],
    )
    result_df = drop_recurring_lines(docs, count_as="n")
    assert sorted(result_df.collect()) == [
        (i, "\n".join(lines), 4) for i, lines in enumerate(content)
    ]
    assert not re.search("EvalPython|InArrow|InPandas", plan(result_df))
    assert dict(find_recurring_templates(docs).collect()) == {
        "Posted by <*> in the news section": 6,
        "Posted by our staff for <*> today": 6,
        "Page <*> of <*>": 6,
        f"{passage} says <*>": 6,
    }


def replace_tokens(line, replacement, positions):
    return " ".join(
        replacement if i in positions else token for i, token in enumerate(line.split())
    )


def test_lines_of_any_length_are_compared_token_by_token(spark, prose):
    similar_lines = []
    dissimilar_lines = []
    expected_templates = {}
    for length in (10, 17, 93, 1000):
        positions = set(range(2, length, 3)[: length * 3 // 10])
        line, other_line = prose(length), prose(length)
        similar_lines += [replace_tokens(line, name, positions) for name in NAMES[:3]]
        dissimilar_lines += [
            replace_tokens(other_line, name, positions | {3}) for name in NAMES[:3]
        ]
        expected_templates[replace_tokens(line, "<*>", positions)] = 3
    docs = make_documents_df(spark, [*similar_lines, *dissimilar_lines])
    assert column(drop_recurring_lines(docs), "text") == [
        *[""] * len(similar_lines),
        *dissimilar_lines,
    ]
    assert dict(find_recurring_templates(docs).collect()) == expected_templates


@pytest.mark.parametrize("n_leaders, max_broadcast_rows", [(1, 1000), (20, 0)])
def test_finds_template_despite_more_frequent_unrelated_lines(
    spark, monkeypatch, n_leaders, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # Synthetic data: the template's lines share one band, which also contains all the frequent lines.
    words = ["x" * length for length in range(1, n_leaders + 1)]
    frequent_lines = [
        *[f"Posted by {word} in {word}" for word in words],
        "Posted by staff under News",
    ] * 2
    docs = make_documents_df(
        spark, [*frequent_lines, *[f"Posted by {name} in News" for name in NAMES]]
    )
    assert column(drop_recurring_lines(docs), "text") == [
        *frequent_lines,
        *[""] * len(NAMES),
    ]
    assert dict(find_recurring_templates(docs).collect()) == {
        "Posted by <*> in News": len(NAMES)
    }


def test_variable_leading_token_becomes_wildcard(spark, prose):
    names = [prose(4).replace(" ", "") for _ in range(50)]
    lines = [
        "{} liked this post and shared it with all of their friends",
        "Hello {} and welcome back",
    ]
    docs = make_documents_df(
        spark,
        [line.format(name) for line in lines for name in [*names, names[0], names[0]]],
    )
    assert set(column(drop_recurring_lines(docs), "text")) == {""}
    assert dict(find_recurring_templates(docs).collect()) == {
        line.format("<*>"): 50 for line in lines
    }


def make_shapes_df(spark, leaves):
    """Return each leaf's distinct lines with random frequencies, both as rows and as a checkpointed DataFrame."""
    rng = random.Random(1)
    lines = [
        (leaf, list(line))
        for leaf, leaf_lines in enumerate(leaves)
        for line in sorted(set(leaf_lines))
    ]
    shape_ids = rng.sample(range(len(lines)), len(lines))
    rows = [
        (leaf, shape_id, hashes, rng.choice([1, 1, 1, 2]))
        for shape_id, (leaf, hashes) in zip(shape_ids, lines)
    ]
    return (
        rows,
        spark.createDataFrame(
            rows, "leaf bigint, shape bigint, hashes array<int>, n bigint"
        ).checkpoint(),
    )


def random_lines(n_lines, *token_cardinalities):
    rng = random.Random(n_lines)
    return [tuple(map(rng.randrange, token_cardinalities)) for _ in range(n_lines)]


def test_find_heads_matches_all_pairs_comparison(spark):
    rng = random.Random(1)
    clustered_lines = [
        tuple(token if rng.random() < 0.85 else rng.randrange(500) for token in line)
        for line in random_lines(30, *[1] * 8, *[500] * 12) * 20
    ]
    leaves = [
        clustered_lines,
        random_lines(900, 1, 1, 30, 30, 30, 1),
        random_lines(150, *[2] * 20),
        random_lines(3, 9, 9),
    ]
    rows, shapes_df = make_shapes_df(spark, leaves)
    expected = {}
    for leaf in range(len(leaves)):
        ranked = sorted(
            (row for row in rows if row[0] == leaf),
            key=lambda row: (row[3], row[1]),
            reverse=True,
        )
        tokens = np.array([row[2] for row in ranked])
        head_indices = (
            (tokens[:, None] == tokens).sum(axis=2) >= math.ceil(0.7 * tokens.shape[1])
        ).argmax(axis=1)
        expected |= {
            row[1]: ranked[i][1]
            for row, i in zip(ranked, head_indices)
            if ranked[i] is not row
        }
    assert dict(line_heads.find_heads(shapes_df, 0.7).collect()) == expected


def test_comparisons_scale_linearly_for_dissimilar_lines_sharing_constant_tokens(
    spark, monkeypatch
):
    original_compare = line_heads.compare
    pair_counts = Counter()

    def compare_spy(pairs_df, shapes_df):
        pair_counts[n_lines] += pairs_df.count()
        return original_compare(pairs_df, shapes_df)

    monkeypatch.setattr(line_heads, "compare", compare_spy)
    for n_lines in (1000, 2000):
        vocab_size = n_lines // 3
        leaves = [
            random_lines(n_lines, 1, 1, 10**9, 1, 10**9),
            random_lines(n_lines, 1, vocab_size, 1, vocab_size, 1, vocab_size),
        ]
        line_heads.find_heads(make_shapes_df(spark, leaves)[1], 0.7)
    assert (
        0 < pair_counts[1000] < 20_000 and pair_counts[2000] < 2.2 * pair_counts[1000]
    )


def test_distinct_near_duplicate_clusters_in_one_leaf_avoid_pairwise_shuffle(
    spark, monkeypatch
):
    original_compare = line_heads.compare
    pair_counts = []

    def compare_spy(pairs_df, shapes_df):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, shapes_df)

    def make_near_duplicates(length, n_changed):
        """Generate random lines, each with a near duplicate whose last `n_changed` tokens differ."""
        lines = random_lines(30, *[10**9] * length)
        return lines + [
            (*line[:-n_changed], *[~token for token in line[-n_changed:]])
            for line in lines
        ]

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(line_heads, "compare", compare_spy)
    rows, shapes_df = make_shapes_df(
        spark, [make_near_duplicates(64, 1), make_near_duplicates(150, 45)]
    )
    ranked = sorted(rows, key=lambda row: (row[3], row[1]))
    heads = {(leaf, hashes[0]): shape_id for leaf, shape_id, hashes, _ in ranked}
    expected = {
        shape_id: head
        for leaf, shape_id, hashes, _ in rows
        if (head := heads[leaf, hashes[0]]) != shape_id
    }
    assert dict(line_heads.find_heads(shapes_df, 0.7).collect()) == expected
    assert len(expected) == 60 and sum(pair_counts) < len(rows)


def test_texts_are_not_retained_in_shuffle_files_when_broadcast_is_disabled(
    spark, prose, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = [f"It was {prose(3000)}" for _ in range(100)]
    files_before = shuffle_files(spark)
    result_df = drop_recurring_lines(
        make_documents_df(spark, [f"{text}\nMenu" for text in texts])
    )
    assert total_size(shuffle_files(spark) - files_before) < sum(map(len, texts)) / 10
    assert column(result_df, "text") == texts


def test_heads_are_unchanged_by_oversized_leaves_and_duplicate_rows(spark, monkeypatch):
    _, shapes_df = make_shapes_df(
        spark,
        [random_lines(30, 1, 1, 1, 99), random_lines(4, 1, 1, 1, 99), [(1, 2, 3, 4)]],
    )
    expected = dict(line_heads.find_heads(shapes_df, 0.7).collect())
    monkeypatch.setattr(line_heads, "MAX_SHAPES_IN_ONE_TASK", 10)
    assert (
        dict(line_heads.find_heads(shapes_df.union(shapes_df), 0.7).collect())
        == expected
        != {}
    )


def test_duplicate_documents_count_once_and_keep_first_preserves_first_document(
    spark, prose
):
    duplicate_text = f"{prose(20)}\n{prose(20)}"
    shared_line = prose(20)
    endings = [prose(5) for _ in range(3)]
    variants = [f"{shared_line}\n{ending}" for ending in endings]
    docs = make_documents_df(spark, [*[duplicate_text] * 5, *variants, variants[0]])
    expected = [*[duplicate_text] * 5, variants[0], *endings[1:], variants[0]]
    assert column(drop_recurring_lines(docs, keep_first=True), "text") == expected


def test_handles_edge_case_rows_and_skewed_line_frequency(spark, prose):
    long_line = prose(200_000)
    many_lines = [prose(8) for _ in range(20_000)]
    input_rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (None, "Menu"),
        (5, f"Menu\n{long_line}"),
        (5, "other\nMenu"),
    ]
    input_rows += [(6, "\nMenu\n".join(many_lines))] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(input_rows, "doc_id bigint, text string"),
        "document",
        "line_no",
    )
    result_df = drop_recurring_lines(docs)
    rows = result_df.collect()
    expected = [
        *input_rows[:3],
        (None, ""),
        (5, long_line),
        (5, "other"),
        *[(6, "\n".join(many_lines))] * 2,
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert result_df.columns == docs.columns
    assert_conflicting_columns_preserved(rows)
    assert find_recurring_templates(docs).collect() == [("Menu", 4)]


def test_handles_empty_input(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
    assert find_recurring_templates(make_documents_df(spark, [])).collect() == []
