import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    plan,
    with_conflicting_columns,
)
from touchline.llm import cgk, decontamination
from touchline.llm.decontamination import (
    BenchmarkIndex,
    MatchingConfig,
    drop_contaminated,
    find_leaks,
)
from touchline.operators import joins


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng):
    """Return `text` with `n_edits` random word deletions, substitutions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return " ".join(words)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        pattern = rng.choices(range(3), k=rng.randint(1, 70))
        text = rng.choices(range(4), k=rng.randint(0, 90))
        assert cgk.substring_edit_distance(pattern, text) == brute_force_edit_distance(
            pattern, text
        )


def test_shifted_sequence_embeds_with_small_hamming_distance():
    original = np.arange(1, 61)
    embeddings = cgk.embed(
        np.array([original, np.r_[99, original[:-1]], original + 100]), range(200), 100
    )
    assert (embeddings[:, 0] != embeddings[:, 1]).mean() < 0.3
    assert (embeddings[:, 0] != embeddings[:, 2]).mean() > 0.99


@pytest.mark.parametrize("length", [5, 9, 14, 30, 45, 64])
def test_recall_and_distances_against_brute_force(prose, length):
    rng = random.Random(length)
    max_edits = length // 5
    items = [prose(length) for _ in range(100)]
    cases = [
        (
            item_id,
            f"{prose(item_id % 7)} {apply_random_edits(item, n_edits, rng)} {prose(item_id % 5)}",
        )
        for n_edits in (max_edits, max_edits + 2)
        for item_id, item in enumerate(items)
    ]
    hits_by_doc = (
        BenchmarkIndex(list(enumerate(items)), MatchingConfig())
        .hits(pa.array([text for _, text in cases]))
        .to_pylist()
    )
    distances = [
        brute_force_edit_distance(items[item_id].split(), text.split())
        for item_id, text in cases
    ]
    for (item_id, _), hits, distance in zip(cases, hits_by_doc, distances):
        assert hits in (
            [[], [{"item_id": item_id, "edits": distance, "is_short": False}]]
            if distance <= max_edits
            else [[]]
        )
    assert sum(map(bool, hits_by_doc)) >= 0.95 * sum(
        distance <= max_edits for distance in distances
    )


# Each pattern edits a fifth of the words. The "run" patterns apply `n` consecutive edits beginning at `start`.
EDIT_PATTERNS = {
    "run deleted": lambda words, n, start: words[:start] + words[start + n :],
    "run inserted": lambda words, n, start: words[:start]
    + ["other"] * n
    + words[start:],
    "run replaced": lambda words, n, start: words[:start]
    + ["other"] * n
    + words[start + n :],
    "fifths deleted": lambda words, n, start: [
        word for i, word in enumerate(words) if i % 5 < 4
    ],
    "fifths inserted": lambda words, n, start: [
        f"other {word}" if i % 5 == 4 else word for i, word in enumerate(words)
    ],
    "fifths replaced": lambda words, n, start: [
        "other" if i % 5 == 4 else word for i, word in enumerate(words)
    ],
}


@pytest.mark.parametrize("length", [10, 30, 60, 64, 65, 300])
def test_detects_each_edit_pattern_with_exact_distance(prose, length):
    items = [prose(length).split() for _ in range(200 if length < 100 else 20)]
    n_edits = length // 5
    index = BenchmarkIndex(
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
        MatchingConfig(),
    )
    for name, apply_edits in EDIT_PATTERNS.items():
        texts = [
            f"{prose(9)} {' '.join(apply_edits(words, n_edits, (length - n_edits) // 2))} {prose(9)}"
            for words in items
        ]
        hits_by_item = {
            item_id: hits
            for item_id, hits in enumerate(index.hits(pa.array(texts)).to_pylist())
            if hits
        }
        assert len(hits_by_item) >= 0.95 * len(items), name
        for item_id in list(hits_by_item)[:20]:
            distance = brute_force_edit_distance(items[item_id], texts[item_id].split())
            assert hits_by_item[item_id] == [
                {"item_id": item_id, "edits": distance, "is_short": False}
            ]


@pytest.mark.parametrize("length", [64, 65, 300])
def test_half_of_item_is_not_flagged_as_leak(prose, length):
    words = prose(length).split()
    index = BenchmarkIndex([(1, " ".join(words))], MatchingConfig())
    assert index.hits(pa.array([" ".join(words[: length // 2])])).to_pylist() == [[]]


def test_short_items_are_matched_exactly_and_reported_separately(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "Yes"), (2, "the capital of Peru"), (3, "New York")]
    )
    docs = make_documents_df(
        spark,
        [
            "The capital of Peru?",
            "the capital of Chile",
            "yes, in New York",
            "York, new eyes",
        ],
    )
    result_df = find_leaks(docs, benchmark_df, MatchingConfig(max_edit_share=0.3))
    assert (
        column(result_df, "short_items") == [[2], [], [1, 3], []]
        and column(result_df, "leaks") == [[]] * 4
    )
    assert drop_contaminated(docs, benchmark_df).count() == 4
    assert sorted(
        row.doc_id
        for row in drop_contaminated(
            docs, benchmark_df, MatchingConfig(min_item_words=1)
        ).collect()
    ) == [1, 3]


def test_find_leaks_handles_case_punctuation_multiline_and_long_items(spark, prose):
    question = prose(20) + " straße"
    answer = prose(20)
    long_item = prose(300)
    chinese_item = "北京是中国的首都吗"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, f"{question}?\n{answer}."),
            (2, long_item),
            (3, "too short"),
            (4, chinese_item),
        ],
    )
    texts = [
        f"{prose(200_000)} “{question.upper().replace(' ', '’, ')}” {answer}",
        f"{prose(5)} {answer}",
        apply_random_edits(long_item, 30, random.Random(1)),
        f"请问{chinese_item}？",
        f"too short {' '.join(question.split()[:8])} {prose(100)}",
        " ".join(reversed(long_item.split())),
    ]
    result_df = find_leaks(make_documents_df(spark, texts).coalesce(1), benchmark_df)
    assert [
        [leak.item_id for leak in leaks] for leaks in column(result_df, "leaks")
    ] == [[1], [1], [2], [4], [], []]
    assert "Exchange" not in plan(result_df)


def test_matches_do_not_span_document_boundaries(prose):
    words = prose(30).split()
    index = BenchmarkIndex([(1, " ".join(words))], MatchingConfig())
    assert index.hits(
        pa.array([" ".join(words[:15]), " ".join(words[15:])])
    ).to_pylist() == [[], []]


def test_vocabulary_overlap_alone_does_not_trigger_embedding(monkeypatch):
    words = [f"word{i}" for i in range(40)]
    index = BenchmarkIndex([(1, " ".join(words))], MatchingConfig())
    monkeypatch.setattr(
        cgk, "lsh_keys", lambda *_: pytest.fail("a window was embedded")
    )
    assert index.hits(
        pa.array([" ".join(random.Random(1).choices(words, k=5000))])
    ).to_pylist() == [[]]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 200])
def test_handles_edge_case_rows_in_single_or_multiple_passes(
    spark, prose, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "MAX_BYTES_PER_PASS", bytes_per_pass)
    item_a, item_b = prose(20), prose(25)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item_a),
            (1, item_a),
            (2, item_a),
            (None, item_b),
            (3, None),
            (4, ""),
            (5, "?!"),
        ],
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", f"{item_b} {item_a} {item_a}"]), "leaks"
    )
    assert column(find_leaks(docs, benchmark_df), "leaks") == [
        [],
        [],
        [(None, 0), (1, 0), (2, 0)],
    ]
    clean_rows = drop_contaminated(
        docs.union(docs), benchmark_df.withColumn("doc_id", benchmark_df.item_id)
    ).collect()
    assert sorted((row.doc_id, row.leaks) for row in clean_rows) == [
        (0, "mine"),
        (0, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_conflicting_columns_preserved(clean_rows)


def test_multiple_passes_with_shuffle_join_match_single_pass(spark, prose, monkeypatch):
    variants = [prose(20) for _ in range(8)]
    benchmark_df = make_benchmark_df(spark, [(1, text) for text in variants]).coalesce(
        1
    )
    texts = [
        " ".join(variants),
        f"{variants[0].rsplit(' ', 1)[0]} other",
        prose(30),
        None,
    ]
    docs = make_documents_df(spark, texts * 2).coalesce(1)
    single_pass_rows = sorted(find_leaks(docs, benchmark_df).collect())
    assert [row.leaks for row in single_pass_rows] == [[(1, 0)], [(1, 1)], [], []] * 2
    monkeypatch.setattr(decontamination, "MAX_BYTES_PER_PASS", 600)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert sorted(find_leaks(docs, benchmark_df).collect()) == single_pass_rows


def test_handles_empty_inputs(spark, prose):
    docs = make_documents_df(spark, [prose(30)])
    benchmark_df = make_benchmark_df(spark, [(1, "short")])
    assert (
        column(find_leaks(docs, benchmark_df), "leaks")
        == column(find_leaks(docs, benchmark_df.limit(0)), "leaks")
        == [[]]
    )
    assert find_leaks(docs.limit(0), benchmark_df).collect() == []
