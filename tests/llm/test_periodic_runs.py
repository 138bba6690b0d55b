import os
import random
from itertools import product

import numpy as np
import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    plan,
    with_conflicting_columns,
)
from touchline.llm.periodic_runs import find_runs, find_periodic_runs
from touchline.llm.suffix_tree import SuffixTree


def brute_force_runs(words, min_words=12):
    """Find periodic runs by trying every period in ascending order, keeping the smallest for each span."""
    words = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, words[period:] == words[:-period], False])
        )
        for start, end in zip(boundaries[::2].tolist(), boundaries[1::2].tolist()):
            if end + period - start >= max(min_words, 2 * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_collapse_runs(text, min_words=12):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = brute_force_runs(words, min_words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def test_suffix_tree_sorts_suffixes_and_computes_longest_common_extensions():
    rng = random.Random(1)
    for _ in range(300):
        symbols = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 30))
        tree = SuffixTree(symbols)
        positions = range(len(symbols) + 1)
        assert np.argsort(tree.order).tolist() == sorted(
            positions, key=lambda pos: symbols[pos:]
        )
        pairs = list(product(positions, positions))
        expected = [
            len(os.path.commonprefix([symbols[first:], symbols[second:]]))
            for first, second in pairs
        ]
        assert tree.common_extensions(*np.array(pairs).T).tolist() == expected


def test_short_sequences_and_fibonacci_word_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for words in [
        *product(range(2), repeat=10),
        *product(range(3), repeat=6),
        fibonacci,
        [],
        [7],
    ]:
        assert find_periodic_runs(words, 2) == brute_force_runs(words, 2)
    assert find_periodic_runs(fibonacci) == brute_force_runs(fibonacci)


@pytest.mark.parametrize("min_words", [2, 7, 12])
def test_nested_and_borderline_runs_match_brute_force(spark, prose, min_words):
    rng = random.Random(min_words)

    def make_periodic_text():
        pattern = prose(rng.randint(1, 9)).split() * rng.choice([1, 1, 5]) + [
            prose(1)
        ] * rng.randint(0, 1)
        return " ".join(
            (pattern * 14)[
                : rng.choice([11, 12, 2 * len(pattern) - 1, 2 * len(pattern), 60])
            ]
        )

    texts = [
        rng.choice(" \t\n\v\f\r").join(
            make_periodic_text() for _ in range(rng.randint(1, 3))
        )
        for _ in range(400)
    ]
    result = find_runs(make_documents_df(spark, texts), min_words)
    assert [(row.runs, row.collapsed) for row in sorted(result.collect())] == [
        brute_force_collapse_runs(t, min_words) for t in texts
    ]
    assert "Exchange" not in plan(result)


def test_handles_edge_case_rows(spark, prose):
    nbsp_text = " ".join("a" * 20)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, f" {nbsp_text}\n\nb "),
        *[(5, "é " * 12 + "ü " * 12)] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "runs", "collapsed"
    )
    actual = find_runs(docs).collect()
    expected = [
        *[([], "")] * 3,
        ([], f"{nbsp_text} b"),
        *[([(0, 12, 1), (12, 12, 1)], "é ü")] * 2,
    ]
    assert [(row.runs, row.collapsed) for row in actual] == expected
    assert_conflicting_columns_preserved(actual)
    assert find_runs(docs.limit(0)).collect() == []


def test_handles_very_long_texts(spark):
    pattern = " ".join(map(str, range(100_000)))
    result = find_runs(
        make_documents_df(spark, [f"first {pattern} {pattern} last", "ha " * 200_000])
    )
    assert column(result, "runs") == [[(1, 200_000, 100_000)], [(0, 200_000, 1)]]
    assert column(result, "collapsed") == [f"first {pattern} last", "ha"]
