import random
from statistics import mean, stdev

import pytest

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    plan,
    with_conflicting_columns,
)
from touchline.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    fingerprint_to_hex,
    iter_chunks,
    containment,
    with_fingerprints,
)


def reference_chunks(data, min_bytes=16, normal_bytes=64, max_bytes=256):
    """Split `data` into content-defined chunks, updating the Gear rolling hash one byte at a time."""
    chunks = []
    start = 0
    rolling_hash = 0
    normal_bits = normal_bytes.bit_length() - 1
    gear_table = GEAR_TABLE.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        mask_bits = normal_bits + 1 if end - start < normal_bytes else normal_bits - 1
        if (
            end - start >= min_bytes
            and rolling_hash >> (32 - mask_bits) == 0
            or end - start == max_bytes
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def reference_containment(query, target):
    query_chunks, target_chunks = (
        set(reference_chunks((text or "").encode())) for text in (query, target)
    )
    return (
        sum(map(len, query_chunks & target_chunks)) / sum(map(len, query_chunks))
        if query_chunks
        else float(not target_chunks)
    )


def compute_containment_scores(spark, pairs):
    docs = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id int, text string, other string",
    )
    fingerprints_df = with_fingerprints(with_fingerprints(docs), "other", "of_other")
    assert plan(fingerprints_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan(fingerprints_df)
    return column(
        fingerprints_df.withColumn("share", containment("fingerprint", "of_other")),
        "share",
    )


@pytest.mark.parametrize(
    "sizes", [(16, 64, 256), (1, 2, 2), (5, 8, 9), (100, 1024, 4000)]
)
def test_chunks_match_reference_implementation(prose, sizes):
    texts = [
        b"",
        b"a",
        b"a" * 9000,
        random.Random(1).randbytes(20_000),
        *[prose(n).encode() for n in range(1, 200, 7)],
    ]
    for text in texts:
        assert list(iter_chunks(text, ChunkingConfig(*sizes))) == reference_chunks(
            text, *sizes
        )


def test_chunk_sizes_cluster_around_normal_size(prose):
    sizes = list(map(len, iter_chunks(prose(50_000).encode())))[:-1]
    assert (
        16 <= min(sizes)
        and max(sizes) <= 256
        and 60 < mean(sizes) < 85
        and stdev(sizes) < 0.55 * mean(sizes)
    )


def test_containment_is_length_weighted_and_shift_resistant(spark, prose):
    first = prose(2000)
    second = prose(2000)
    unrelated = prose(2000)
    combined = f"{first} {second}"
    pairs = [
        (first, f"é{first}"),
        (second, combined),
        (combined, f"{second} {first}"),
        (combined, first),
        (first, unrelated),
    ]
    scores = compute_containment_scores(spark, pairs)
    assert scores == [reference_containment(*pair) for pair in pairs]
    assert scores == pytest.approx([1, 1, 1, 0.5, 0], abs=0.05)


def test_containment_handles_null_empty_short_and_long_texts(spark, prose):
    long_text = prose(400_000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", None),
        ("😀", "😀"),
        (long_text, long_text),
        (long_text, long_text[len(long_text) // 4 :]),
    ]
    assert compute_containment_scores(spark, pairs) == pytest.approx(
        [1, 0, 0, 1, 1, 0.75], abs=0.001
    )


def test_handles_edge_case_rows(spark):
    input_rows = [(1, None), (None, "same"), *[(3, "same")] * 2]
    docs = with_conflicting_columns(
        spark.createDataFrame(input_rows, "doc_id bigint, text string"), "fingerprint"
    )
    rows = (
        with_fingerprints(docs)
        .withColumn("shown", fingerprint_to_hex("fingerprint"))
        .collect()
    )
    assert [row.shown for row in rows] == ["", *[f"{rows[1].fingerprint[0]:016x}"] * 3]
    assert_conflicting_columns_preserved(rows)
    assert with_fingerprints(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        ChunkingConfig(normal_bytes=48)
