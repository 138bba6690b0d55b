import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.frames import (
    assert_conflicting_columns_preserved,
    column,
    with_conflicting_columns,
)
from touchline.llm.slicing import SlicedCodebook
from touchline.llm.vector_codes import Quantisation, compress, decompress, fit_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows):
    """Compute the expected job output by comparing every subvector with every entry in its codebook."""
    rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    subvectors = (
        np.array([[math.floor(4096 * x) for x in row[1]] for row in rows])
        .reshape(len(rows), 8, -1)
        .swapaxes(0, 1)
    )
    codebooks = subvectors[:, :16].copy()
    for iteration in range(7):
        distances = np.square(subvectors[:, :, None] - codebooks[:, None]).sum(axis=3)
        assignments = distances.argmin(axis=2)
        for subspace in range(8 if iteration < 6 else 0):
            for entry in set(assignments[subspace]):
                members = subvectors[subspace, assignments[subspace] == entry]
                codebooks[subspace, entry] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    checksum = hashlib.sha256(
        ",".join(str(int(value)) for value in codebooks.flat).encode()
    ).hexdigest()
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], checksum)
        for row, code, error in zip(rows, assignments.T.tolist(), errors)
    ]


@pytest.mark.parametrize(
    "n_entries, spread, centre",
    [(1, 5, 0), (16, 2, 0), (64, 3, 2**60), (200, 1000, -50)],
)
def test_sliced_codebook_returns_nearest_entry_with_lowest_index(
    n_entries, spread, centre
):
    rng = np.random.default_rng(n_entries)
    entries, points = (
        centre + rng.integers(-spread, spread, (n, 3)) for n in (n_entries, 2000)
    )
    distances = np.square(points[:, None] - entries).sum(axis=2)
    indices, min_distances = SlicedCodebook(entries).nearest(points)
    assert (
        indices.tolist() == distances.argmin(axis=1).tolist()
        and min_distances.tolist() == distances.min(axis=1).tolist()
    )


def test_sliced_codebook_prunes_most_candidates_for_points_near_an_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-100_000, 100_000, (256, 8))
    points = np.repeat(entries, 4, axis=0) + rng.integers(-50, 50, (1024, 8))
    assert len(SlicedCodebook(entries).candidates(points)[0]) < 0.05 * len(
        points
    ) * len(entries)


def test_small_set_of_edge_case_vectors_round_trips_exactly(spark):
    rows = [
        (None, [1.5, -2.0, 2.0**40], 0),
        *[(1, [0.25], 0)] * 2,
        (2, [], 0),
        (3, [1e30, 0.0, 0.0], 0),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "code", "error", "restored", "slot"
    )
    codebooks = fit_codebooks(vectors, Quantisation(parts=2, rounds=1))
    actual = decompress(compress(vectors, codebooks), codebooks).collect()
    assert [(row.vec_id, row.error, row.restored) for row in actual] == [
        (None, 0, [1.5, -2.0, 2.0**40, 0]),
        *[(1, 0, [0.25, 0, 0, 0])] * 2,
        (2, 0, [0, 0, 0, 0]),
    ]
    assert_conflicting_columns_preserved(actual)
    assert (
        decompress(spark.sql("select binary(null) as code"), codebooks).first().restored
        is None
    )
    outliers = spark.createDataFrame(
        [(1, [0.0, 0.0, 2.0**18], 0), (2, [2.0**30], 0)], SCHEMA
    )
    assert column(compress(outliers, codebooks), "error", by="vec_id") == [2**60, None]
    with pytest.raises(PythonException, match="of this length"):
        compress(
            spark.createDataFrame([(1, [0.0] * 5, 0)], SCHEMA), codebooks
        ).collect()
