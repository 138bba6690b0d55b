"""Vector compression to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

Vectors are scaled to integers and split into equal-length subvectors, and a codebook is trained for each subspace with
k-means (Lloyd's algorithm) over all rows. All arithmetic is exact, so codes are independent of partitioning. Nearest
centroids are found with `slicing`. Each iteration scans the vectors once and shuffles only one partial sum per task and
codebook component, so large clusters do not cause skew. Cache the input if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, forall, size

from touchline.llm.frames import (
    make_batch_udf,
    limit_arrow_batch_size,
    with_struct_fields,
)
from touchline.llm.slicing import SlicedCodebook, select_exact_dtype

_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Quantisation:
    """Product quantisation settings: `parts` subspaces, `entries` centroids each and `rounds` k-means iterations.

    Each vector component x is converted to the integer floor(`scale` * x).
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not (
            self.parts > 0
            and 0 < self.entries <= 256
            and self.rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                "parts and scale must be positive, entries from 1 to 256 and rounds not negative"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) indexed by (subspace, centroid, dimension), and their `scale` factor."""

    entries: np.ndarray
    scale: int

    def parts_of(self, embeddings: pa.Array) -> np.ndarray:
        """Return scaled subvectors indexed by (subspace, row, dimension). Short vectors are zero-padded."""
        n_subspaces, _, sub_dim = self.entries.shape
        scaled = np.zeros((len(embeddings), n_subspaces * sub_dim), np.int64)
        has_value = (
            np.arange(n_subspaces * sub_dim)
            < pc.list_value_length(embeddings).to_numpy()[:, None]
        )
        scaled[has_value] = np.floor(
            pc.list_flatten(embeddings).to_numpy().astype(float) * self.scale
        )
        subvectors = scaled.reshape(len(embeddings), n_subspaces, sub_dim).transpose(
            1, 0, 2
        )
        return subvectors.astype(
            select_exact_dtype(max(scaled.shape), scaled, self.entries)
        )

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index per (subspace, row) and each row's total squared distance."""
        matches = [
            SlicedCodebook(centroids).nearest(points)
            for centroids, points in zip(self.entries, subvectors)
        ]
        return np.array([centroid_ids for centroid_ids, _ in matches]), sum(
            distance for _, distance in matches
        )


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    return vectors.filter(
        forall(
            "embedding", lambda value: F.abs(value.cast("double")) < _INT64_MAX / scale
        )
    )


def _run_kmeans_step(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, updating each non-empty cluster's centroid to the floored mean of its subvectors."""
    n_subspaces, n_centroids, sub_dim = codebooks.entries.shape
    shape = (n_subspaces, n_centroids, sub_dim + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in filter(len, batches):
            subvectors = codebooks.parts_of(batch["embedding"])
            sums = np.zeros(shape, subvectors.dtype)
            with_counts = np.dstack([subvectors, np.ones_like(subvectors[:, :, :1])])
            np.add.at(
                sums,
                (np.arange(n_subspaces)[:, None], codebooks.assign(subvectors)[0]),
                with_counts,
            )
            totals += sums.astype(object)
        slots = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "slot": slots,
                "total": pa.array(totals.flat[slots].tolist(), pa.decimal128(38)),
            }
        )

    totals = np.zeros(shape, object)
    partial_sums = limit_arrow_batch_size(vectors).mapInArrow(
        aggregate_partition, "slot bigint, total decimal(38, 0)"
    )
    for slot, total in partial_sums.groupBy("slot").sum("total").collect():
        totals.flat[slot] = int(total)
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(means.astype(np.int64), codebooks.scale)


def fit_codebooks(
    vectors: DataFrame, quantisation: Quantisation = Quantisation()
) -> Codebooks:
    """Fit codebooks on every `embedding` that `compress` keeps, seeded from the rows with the smallest `vec_id`.

    Null ids sort last, ties are broken by vector, and duplicate rows are all counted. The codebooks are smaller if
    there are fewer vectors than requested centroids. The subvector dimension is derived from the longest vector.
    """
    valid_vectors = _filter_valid_vectors(
        vectors.select("vec_id", "embedding"), quantisation.scale
    )
    max_dim = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    empty_centroids = np.zeros(
        (quantisation.parts, 0, -(-max_dim // quantisation.parts)), np.int64
    )
    seed_rows = valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").take(
        quantisation.entries
    )
    seeds = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
    initial_centroids = Codebooks(empty_centroids, quantisation.scale).parts_of(seeds)
    codebooks = Codebooks(initial_centroids.astype(np.int64), quantisation.scale)
    for _ in range(quantisation.rounds if seed_rows else 0):
        codebooks = _run_kmeans_step(valid_vectors.select("embedding"), codebooks)
    return codebooks


def compress(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode each `embedding`, adding its `code` (one byte per subvector) and squared `error` in scaled units.

    Rows are dropped if the vector is null or has a component that is null, non-finite or overflows int64 when scaled.
    Ties go to the lowest centroid index, and `error` is null if it overflows int64. Short or empty vectors are
    zero-padded, while vectors longer than the codebooks support raise an error. Duplicate rows get identical results,
    and empty input yields empty output. Existing `code` and `error` columns are overwritten; all others are preserved.
    """
    n_subspaces, n_centroids, sub_dim = codebooks.entries.shape

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        if (
            not n_centroids
            or pc.max(pc.list_value_length(embeddings)).as_py() > n_subspaces * sub_dim
        ):
            raise ValueError("the codebooks were not fitted on vectors of this length")
        centroid_ids, errors = codebooks.assign(codebooks.parts_of(embeddings))
        codes = pa.array(
            list(map(bytes, np.ascontiguousarray(centroid_ids.T, np.uint8))),
            pa.binary(),
        )
        errors = pa.array(
            np.minimum(errors, _INT64_MAX).astype(np.int64), mask=errors > _INT64_MAX
        )
        return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    valid_vectors = _filter_valid_vectors(vectors, codebooks.scale)
    return with_struct_fields(
        valid_vectors,
        make_batch_udf(
            valid_vectors, lambda: encode_batch, "code binary, error bigint"
        )("embedding"),
    )


def decompress(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `restored`, the vector reconstructed from each `code` in the original units, or null for a null code."""
    n_subspaces, _, sub_dim = codebooks.entries.shape

    def decode_batch(codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(
            b"".join(codes.fill_null(bytes(n_subspaces)).to_pylist()), np.uint8
        ).reshape(-1, n_subspaces)
        values = (
            codebooks.entries[np.arange(n_subspaces), centroid_ids].ravel()
            / codebooks.scale
        )
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * n_subspaces * sub_dim
        return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

    return encoded.withColumn(
        "restored",
        make_batch_udf(encoded, lambda: decode_batch, "array<double>")("code"),
    )
