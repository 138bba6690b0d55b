"""Input fingerprinting and stage tracking for resuming long-running jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from touchline.operators.joins import union_all
from touchline.sources.warehouse import Warehouse


def row_checksum() -> Column:
    """Return a hash of all columns, cast to decimal so that it can be summed without overflow."""
    # Serialize to JSON first, because hashing the columns directly cannot distinguish which one is null.
    row_json = to_json(
        struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return xxhash64(row_json).cast("decimal(28,0)")


def fingerprint(rows: DataFrame) -> str:
    """Return a short fingerprint of the rows' contents, independent of ordering and partitioning."""
    count, checksum = rows.agg(F.count("*"), F.sum(row_checksum())).first()
    return f"{count}-{int(checksum or 0) % 2**64:016x}"


def fingerprint_files(*tables: DataFrame) -> str:
    """Fingerprint the paths, sizes and modification times of the tables' files without reading any data columns."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    return fingerprint(
        union_all(table.select(*metadata_columns) for table in tables).distinct()
    )


def fingerprint_tables(warehouse: Warehouse, *names: str) -> str:
    """Like `fingerprint_files`, but for tables in any storage layout."""
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    return fingerprint(
        reader.load([path for name in names for path in warehouse.paths(name)]).drop(
            "content"
        )
    )


class StageTracker:
    """Tracks a job's completed stages for an `inputs` fingerprint. If the fingerprint changes, all stages rerun."""

    def __init__(self, warehouse: Warehouse, job: str, inputs: str):
        self._warehouse = warehouse
        self._job = job
        self.inputs = inputs
        saved_progress = warehouse.progress.get(job, {})
        self._finished = (
            saved_progress["finished"] if saved_progress.get("inputs") == inputs else []
        )

    def due(self, stage: str) -> bool:
        return stage not in self._finished

    def finish(
        self, stage: str, progress: Mapping[str, object] | None = None, **changes
    ) -> None:
        """Write a stage's `changes` and mark it as complete in a single `Warehouse.commit`."""
        finished = [*self._finished, stage]
        progress = {
            **(progress or {}),
            self._job: {"inputs": self.inputs, "finished": finished},
        }
        self._warehouse.commit(progress=progress, **changes)
        self._finished = finished
