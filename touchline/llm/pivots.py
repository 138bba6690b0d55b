"""Find near-duplicate 64-bit fingerprints by Hamming distance, using pivot distance tables.

By the triangle inequality, the distance between two fingerprints is at least the difference between their distances to
any third one. Each fingerprint's distances to `N_PIVOTS` reference fingerprints are precomputed, a pair is pruned if
they differ by too much for any pivot, and the exact distance is computed only for the remaining candidates.

Each distance table is local to one task, so fingerprints are first partitioned into small *cells*. The bits that vary
within a cell are split into `max_distance + 1` bands, so every near-duplicate pair matches on at least one band and
lands in the same subcell. Oversized cells are split recursively, which bounds the group size without losing any pair.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from touchline.llm.numerics import splitmix64
from touchline.operators.components import EDGE_SCHEMA, to_star_edges
from touchline.operators.groups import map_groups
from touchline.operators.joins import join_lookup, union_all
from touchline.sources.scratch import materialize_compact

N_PIVOTS = 32
MAX_CELL_ROWS = 1024

_ROWS_PER_TABLE = 20_000


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint to each pivot."""
    return np.bitwise_count(
        fingerprints[:, None] ^ splitmix64(np.arange(N_PIVOTS))
    ).view(np.int8)


def _within_chebyshev_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask of the row pairs whose largest absolute difference is at most `max_distance`."""
    # Viewing eight booleans as one uint64 is several times faster than taking a maximum along short rows.
    exceeds_limit = (np.abs(left - right) > max_distance).view(np.uint64)
    return reduce(np.bitwise_or, exceeds_limit.T) == 0


def _find_edges_within_cells(cells: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Sort each cell by first-pivot distance and compare each row with later rows within `max_distance` on that pivot."""
    cell_ids = cells["cell"].to_numpy()
    ids = cells["id"].to_numpy()
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[:, 0], cell_ids])
    cell_ids = cell_ids[order]
    ids = ids[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    edges = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(ids))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(ids)]
        rows = rows[
            (cell_ids[rows + offset] == cell_ids[rows])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        candidates = rows[
            _within_chebyshev_distance(
                distances.take(rows, axis=0),
                distances.take(rows + offset, axis=0),
                max_distance,
            )
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        edges.append(np.stack([ids[matches], ids[matches + offset]]))
    return to_star_edges(*np.concatenate(edges, axis=1))


def _build_band_masks(varying_bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of `varying_bits` round-robin across `n_bands` bitmasks."""
    all_bits = expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, position: position % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_bands)))


def _split_cells(cells: DataFrame) -> DataFrame:
    subcell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return cells.withColumn("mask", explode("parts")).select(
        "id", "fingerprint", subcell.alias("cell")
    )


def _partition_into_cells(
    fingerprints: DataFrame, n_bands: int, max_cell_rows: int
) -> DataFrame:
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    signed_masks = lit(np.array(initial_masks, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )
    final_cells = []
    cells = _split_cells(
        fingerprints.withColumns({"cell": lit(0), "parts": signed_masks})
    )
    while True:
        oversized_cells = materialize_compact(
            cells.groupBy("cell")
            .agg(
                count("*").alias("n"),
                bit_or("fingerprint")
                .bitwiseXOR(bit_and("fingerprint"))
                .alias("varying"),
            )
            .filter(col("n") > max_cell_rows)
            .select("cell", _build_band_masks(col("varying"), n_bands).alias("parts"))
        )
        if oversized_cells.isEmpty():
            return union_all([*final_cells, cells])
        cells_with_masks = materialize_compact(
            join_lookup(cells, oversized_cells, ["cell"], spread_by="fingerprint")
        )
        final_cells.append(cells_with_masks.filter("parts is null").drop("parts"))
        cells = _split_cells(cells_with_masks)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return a reduced set of id pairs with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have the bigint columns `id` and `fingerprint`, each unique. It is read more than once.
    """
    if not 0 <= max_distance < max_cell_rows.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {max_cell_rows.bit_length() - 1}, got {max_distance}"
        )
    cells = _partition_into_cells(
        fingerprints.select("id", "fingerprint"), max_distance + 1, max_cell_rows
    )
    find_edges = partial(_find_edges_within_cells, max_distance=max_distance)
    # Materialize the edges so that downstream consumers do not need a second Python worker in the same task.
    return materialize_compact(
        map_groups(cells, "cell", find_edges, EDGE_SCHEMA, _ROWS_PER_TABLE)
    )
