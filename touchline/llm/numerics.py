"""Small NumPy helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix in double precision."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """64 pseudo-random bits for each integer. The constants are those of the SplitMix64 generator."""
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all integers from each start up to its stop: the number of their range, and the integers themselves."""
    sizes = np.maximum(stops - starts, 0)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (starts - np.cumsum(sizes) + sizes)[owners]


# Enough bits for any code point.
SYMBOL_BITS = 21


def pack_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Every three neighbouring symbols, packed into one integer with the first in the highest bits."""
    wide = symbols.astype(np.int64)
    return (wide[:-2] << 2 * SYMBOL_BITS) ^ (wide[1:-1] << SYMBOL_BITS) ^ wide[2:]
