import random
import re

import pytest
import xxhash

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from touchline.llm.pivots import find_near_duplicate_edges
from touchline.llm.simhash import drop_near_duplicates, fingerprint, cluster_by_simhash
from touchline.operators import joins
from touchline.operators.components import connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_components(fingerprints, max_distance=3):
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node], node_bits = root, fingerprints[node]
                stack += [
                    n
                    for n, other_bits in fingerprints.items()
                    if (node_bits ^ other_bits).bit_count() <= max_distance
                ]
    return components


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\r\n\v\f",
        "One",
        "ONE two",
        "a b c",
        "a b c d",
        "a a a a a b",
        "É\u00a0É \x1c İ\x85x ß\vz",
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.usefixtures("many_partitions")
def test_oversized_cells_and_long_chains_preserve_connectivity(spark):
    rng = random.Random(1)

    def flip_random_bits(bits, n, bit_width=64):
        return bits ^ sum(1 << pos for pos in rng.sample(range(bit_width), n))

    values = {
        flip_random_bits(2**64 - 1, rng.randint(1, 7), bit_width=40) for _ in range(900)
    }
    current_bits = rng.getrandbits(64)
    for step in range(300):
        values.add(
            current_bits := flip_random_bits(current_bits, 4 if step % 100 == 0 else 3)
        )
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    rows = [(n, bits - (bits >> 63 << 64)) for n, bits in fingerprints.items()]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(rows, "id bigint, fingerprint bigint"),
        3,
        max_cell_rows=64,
    )
    expected = {
        n: root for n, root in brute_force_components(fingerprints).items() if n != root
    }
    assert dict(connected_components(edges).collect()) == expected


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_handles_edge_case_rows_and_large_duplicate_cluster(
    spark, prose, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    long_text = prose(200_000)
    cluster_text = prose(50)
    duplicate_row_text = prose(50)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + " more"),
        (4, long_text),
        (5, duplicate_row_text),
        (5, duplicate_row_text),
        (None, cluster_text),
    ]
    rows += [(doc_id, cluster_text) for doc_id in range(10, 500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = with_conflicting_columns(docs, "fingerprint", "component_id")
    components = {
        row.doc_id: row.component_id for row in cluster_by_simhash(docs).collect()
    }
    assert components == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 5,
        None: 10,
        **dict.fromkeys(range(10, 500), 10),
    }
    result = drop_near_duplicates(docs)
    deduplicated_rows = result.collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 1, 3, 5, 10]
    assert result.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
