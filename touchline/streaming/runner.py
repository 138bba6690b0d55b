"""Run streaming queries that write to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import map_concurrently
from touchline.sources import files
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse, conform_to_schema

Changes = Mapping[str, DataFrame | Upsert]

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval` such as '30 seconds', the query runs until stopped; otherwise it processes the available data and
    exits. Set the `until` event to stop it from another thread. An interrupted batch is reprocessed on the next run.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None
    until: Event | None = None


def run_stream(
    warehouse: Warehouse,
    job: str,
    rows: DataFrame,
    changes_for: Callable[[DataFrame], Changes],
    pace: Pace,
) -> None:
    """Append `changes_for(batch)` to the warehouse for each micro-batch of new or updated `rows`.

    The batch id is committed along with the changes, so a batch that Spark replays after a crash is skipped.
    """
    checkpoint_dir = f"{warehouse.output_dir}/_streams/{job}"
    if job in warehouse.progress and not files.is_file(
        warehouse.spark, f"{checkpoint_dir}/metadata"
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so {job} cannot tell what it has read; use a new output folder"
        )
    empty_batch = conform_to_schema(warehouse.spark.range(0).limit(0), rows.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The union moves the batch from the streaming session, where AQE is disabled, to the job's session.
        # Replayed batches must still be materialized, because that is what updates the streaming state.
        batch = materialize(empty_batch.union(batch))
        if job in warehouse.progress and (
            batch_id <= warehouse.progress[job] or batch.isEmpty()
        ):
            return
        with warehouse.turn:
            changes = changes_for(batch)
            if any(map(warehouse.is_input, changes)):
                raise ValueError(
                    f"the input holds the tables of an earlier {job}; resume it in its own output folder"
                )
            warehouse.commit(append=changes, progress={job: batch_id})

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.start(checkpointLocation=checkpoint_dir)
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        if pace.until and pace.until.is_set():
            query.stop()
    if job not in warehouse.progress:
        process_batch(empty_batch, -1)


def run_streams_concurrently(
    spark: SparkSession, pace: Pace, *streams: Callable[[Pace], None]
) -> None:
    """Run interdependent, long-running streams concurrently. If one stops or fails, stop all and propagate any error."""
    shared_config = replace(pace, until=pace.until or Event())

    def run_and_signal_stop(stream: Callable[[Pace], None]) -> None:
        try:
            stream(shared_config)
        finally:
            shared_config.until.set()

    map_concurrently(spark, run_and_signal_stop, streams)


def apply_increments(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to `totals` and return the updated totals for the affected keys only."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in keys
    ]
    increments = materialize(increments.groupBy(*keys).agg(*sum_exprs))
    affected_totals = totals.join(increments, list(keys), "left_semi").select(
        *increments.columns
    )
    return increments.unionByName(affected_totals).groupBy(*keys).agg(*sum_exprs)
