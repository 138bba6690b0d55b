"""Apply a Python function to many small groups, batching multiple groups per call."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` so that no group is split across batches."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered > min_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
                n_buffered = n_buffered - last_group_start
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply `func` to Arrow tables of about `batch_size` rows that hold complete groups, sorted by the bigint `key`.

    Unlike `applyInArrow`, this avoids the overhead of one call per group. The caller must ensure groups are small.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key, batch_size))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
