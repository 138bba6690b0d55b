"""Document fingerprints for measuring containment, based on content-defined chunking (Xia et al., 2016).

A rolling gear hash is computed over a text's UTF-8 bytes, and a chunk ends where the hash has enough leading zeros. A
boundary depends only on the last few bytes, so chunks resynchronize soon after an insertion. Chunk sizes are
*normalised*: a boundary requires more zero bits before the target size and fewer after it.

A fingerprint is the sorted set of a text's chunks, each packed into one integer: its digest in the high bits and its
size in the low bits. Fingerprints are compared with Spark's built-in array functions and computed per row, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_size,
    arrow_udf,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from touchline.llm.frames import limit_arrow_batch_size, text_or_empty
from touchline.llm.numerics import splitmix64

SIZE_BITS = 12

GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint32)

_GEAR_BITS = 32
# A boundary requires this many more zero bits before the target size, and this many fewer after it.
_NORMALISATION_LEVEL = 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes. The target, `normal_bytes`, must be a power of two. Only the last chunk can be below `min_bytes`."""

    min_bytes: int = 16
    normal_bytes: int = 64
    max_bytes: int = 256

    def __post_init__(self):
        is_ordered = (
            0 < self.min_bytes < self.normal_bytes <= self.max_bytes < 1 << SIZE_BITS
        )
        if not is_ordered or self.normal_bytes.bit_count() != 1:
            raise ValueError(
                f"sizes must rise from 1 to under {1 << SIZE_BITS}, and normal_bytes be a power of two"
            )


def gear_hashes(text: bytes) -> np.ndarray:
    """Return the rolling hash at each byte: `2 * previous + GEAR_TABLE[byte]`. Each pass doubles the window size."""
    hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    window_size = 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def iter_chunks(
    text: bytes, config: ChunkingConfig = ChunkingConfig()
) -> Iterator[bytes]:
    """Yield the content-defined chunks of `text` in order."""
    min_bytes = config.min_bytes
    normal_bytes = config.normal_bytes
    max_bytes = config.max_bytes
    hashes = gear_hashes(text)
    threshold = (1 << _GEAR_BITS) // normal_bytes
    find_strict_boundary = (hashes < threshold >> _NORMALISATION_LEVEL).tobytes().find
    find_relaxed_boundary = (
        (hashes <= (threshold << _NORMALISATION_LEVEL) - 1).tobytes().find
    )
    start = 0
    while start < len(text):
        end = (
            find_strict_boundary(True, start + min_bytes - 1, start + normal_bytes - 1)
            + 1
            or find_relaxed_boundary(True, start + normal_bytes - 1, start + max_bytes)
            + 1
            or start + max_bytes
        )
        yield text[start:end]
        start = end


def compute_fingerprint(
    text: bytes, config: ChunkingConfig = ChunkingConfig()
) -> list[int]:
    """Return the distinct chunks of `text`, encoded as sorted non-negative 64-bit integers."""
    packed = {
        xxh3_64_intdigest(chunk) >> SIZE_BITS + 1 << SIZE_BITS | len(chunk)
        for chunk in iter_chunks(text, config)
    }
    return sorted(packed)


def with_fingerprints(
    docs: DataFrame,
    column: str = "text",
    name: str = "fingerprint",
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add column `name` with the fingerprint of the full text in `column`. Null or empty text gives an empty array.

    Fingerprints are deterministic across tables and runs. All rows and other columns are preserved, and empty input
    gives empty output.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, config) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    # Unlike iterator UDFs, multiple scalar UDFs in one plan share a Python worker.
    fingerprint_udf = arrow_udf(fingerprint_batch, "array<bigint>")
    return limit_arrow_batch_size(docs).withColumn(
        name, fingerprint_udf(text_or_empty(column).cast("binary"))
    )


def covered_bytes(fingerprint: Column | str) -> Column:
    """Return the total size of a fingerprint's chunks in bytes. Duplicate chunks in a text count once."""
    return aggregate(
        fingerprint,
        lit(0).cast("bigint"),
        lambda total, chunk: total + chunk % (1 << SIZE_BITS),
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of the bytes in fingerprint `query` whose chunks also occur in `reference`.

    An empty fingerprint is contained only in another empty fingerprint. Null input returns null.
    """
    ratio = try_divide(
        covered_bytes(array_intersect(query, reference)), covered_bytes(query)
    )
    return when(
        array_size(query) == 0, (array_size(reference) == 0).cast("double")
    ).otherwise(ratio)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with 16 digits per chunk."""
    return lower(
        array_join(
            transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
        )
    )
