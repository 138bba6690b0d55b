"""Deduplicate streams with bounded state, no matter how late duplicates arrive.

Processed rows are recorded in a table. Each batch scans only the part of that table that could contain its keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from touchline.functions.time import moment
from touchline.operators.joins import make_id_filter
from touchline.sources.schemas import EVENT_NATURAL_KEY
from touchline.sources.scratch import materialize

HORIZON_DAYS = 30


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return left.join(
        right.select(struct(*keys).alias("_taken")),
        struct(*keys) == col("_taken"),
        "left_anti",
    )


def filter_new_events(batch: DataFrame, processed: DataFrame | None) -> DataFrame:
    """Return the match events not in `processed`, deduplicated and sorted by match within partitions.

    Events have no event-time column, so a watermark cannot be used.
    """
    events = batch.dropDuplicates(list(EVENT_NATURAL_KEY))
    if processed is not None:
        events = _null_safe_anti_join(
            events,
            make_id_filter(batch.select("match_id"))(processed),
            EVENT_NATURAL_KEY,
        )
    return materialize(events.sortWithinPartitions("match_id"))


@dataclass(frozen=True)
class WatermarkDeduplicator:
    """Deduplicate a stream by `keys`, which must include the event-time column `time`.

    Spark's state store retains keys within a watermark of `days`, so any row it emits is guaranteed to be new. It drops
    both duplicates and late rows, so only the dropped rows need to be checked against the table of processed rows.
    """

    keys: Sequence[str]
    time: str
    days: int = HORIZON_DAYS

    def watch(self, stream: DataFrame) -> DataFrame:
        """Build the input for `new_rows`: the union of all rows and the deduplicated rows, flagged by `_passed`."""
        watermarked = stream.withColumn(
            "_time", col(self.time).cast("timestamp")
        ).withWatermark("_time", f"{self.days} days")
        deduplicated = watermarked.dropDuplicates([*self.keys, "_time"]).drop("_time")
        return deduplicated.withColumn("_passed", lit(True)).unionByName(
            stream.withColumn("_passed", lit(False))
        )

    def new_rows(self, batch: DataFrame, processed: DataFrame | None) -> DataFrame:
        """Return the rows not in `processed`, deduplicated and sorted by event time within partitions."""
        confirmed_new = batch.filter("_passed")
        incoming = batch.filter("not _passed").dropDuplicates(list(self.keys))
        late_or_duplicate = materialize(
            _null_safe_anti_join(incoming, confirmed_new, self.keys)
        )
        if processed is not None:
            time_range = late_or_duplicate.agg(
                F.min(self.time).cast("string"), F.max(self.time).cast("string")
            ).first()
            late_or_duplicate = _null_safe_anti_join(
                late_or_duplicate,
                processed.filter(col(self.time).between(*map(moment, time_range))),
                self.keys,
            )
        return materialize(
            confirmed_new.unionByName(late_or_duplicate)
            .drop("_passed")
            .sortWithinPartitions(self.time)
        )
