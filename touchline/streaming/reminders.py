"""Remind users when they can pick again, based on stream time: the latest event time of any request.

Accepted picks act as timers. They are keyed by timestamp, so a batch that advances stream time reads only the timers
expiring in that interval, whether or not their users are in the batch. A stateful operator never sees rows behind its
watermark, whereas these timers can be revised: a late pick can supersede an accepted one and retract its reminder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.functions.time import DUMP_TIME, add_one_day, subtract_one_day, moment
from touchline.operators.joins import union_all
from touchline.plans.game.checks import PICK_ROUTES
from touchline.plans.game.cooldown import COOLDOWN_KEY, compute_eligibility
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse
from touchline.streaming.game import LiveCooldown
from touchline.streaming.runner import Changes, Pace, run_stream

REMINDERS = "live_reminders"
PICKS = "live_reminder_picks"
CLOCK = "live_reminder_clock"
REMINDER_KEY = [*COOLDOWN_KEY, "available_at", "request_id"]


def _is_cooldown_expired(stream_time: str | None) -> Column:
    """Check whether the cooldown starting at `received_at` has expired. `stream_time` is None before any request."""
    return (
        col("received_at") <= subtract_one_day(moment(stream_time))
        if stream_time
        else lit(False)
    )


def compute_reminder_changes(
    decisions: DataFrame, timers: DataFrame, before: str | None, after: str | None
) -> DataFrame:
    """Return the reminders issued or retracted as stream time advances from `before` to `after`.

    `timers` holds the cooldowns started before the batch; `decisions` holds its new and revised cooldown decisions.
    """
    was_active = col("was_accepted") & _is_cooldown_expired(before)
    is_active = col("accepted") & _is_cooldown_expired(after)
    revised_reminders = decisions.filter(was_active != is_active).withColumn(
        "stands", is_active
    )
    expiring_timers = timers.filter(
        _is_cooldown_expired(after) & ~_is_cooldown_expired(before)
    )
    fired_timers = expiring_timers.join(
        decisions, [*COOLDOWN_KEY, "request_id"], "left_anti"
    )
    reminder_updates = union_all(
        [revised_reminders, fired_timers.withColumn("stands", lit(True))]
    )
    return reminder_updates.withColumn(
        "available_at", add_one_day(col("received_at"))
    ).select(*REMINDER_KEY, "stands")


def stream_pick_reminders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    now: str = DUMP_TIME,
) -> DataFrame:
    """Write a reminder to `live_reminders` as each cooldown expires in stream time, and return the active reminders.

    Accepted picks start cooldowns. Cooldowns from stored predictions still running at `now` are also included, with a
    null `request_id`. Retracted reminders stay in the table with `stands` false.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cooldown = LiveCooldown(warehouse, PICKS, PICK_ROUTES)
    active_cooldowns = compute_eligibility(warehouse, now).filter("not can_submit")
    initial_timers = materialize(
        active_cooldowns.selectExpr(
            *COOLDOWN_KEY,
            "last_created_at as received_at",
            "bigint(null) as request_id",
        )
    )

    def compute_changes(batch: DataFrame) -> Changes:
        batch_max_time = materialize(batch.agg(F.max("received_at").alias("time")))
        stored_times = warehouse.or_empty(CLOCK, like=batch_max_time)
        before, after = (
            df.agg(F.max("time").cast("string")).first()[0]
            for df in (stored_times, stored_times.union(batch_max_time))
        )
        decisions, cooldown_changes = cooldown.judge(batch)
        timers = union_all(
            [
                initial_timers,
                warehouse.or_empty(PICKS, like=decisions).filter("accepted"),
            ]
        )
        reminders = compute_reminder_changes(
            decisions, timers.select(*initial_timers.columns), before, after
        )
        return {
            **cooldown_changes,
            CLOCK: batch_max_time,
            REMINDERS: Upsert(reminders, REMINDER_KEY),
        }

    request_stream = warehouse.stream("api_requests", pace.max_files_per_batch).drop(
        "payload", "sent_fields"
    )
    run_stream(
        warehouse, "stream_pick_reminders", request_stream, compute_changes, pace
    )
    return warehouse[REMINDERS].filter("stands").drop("stands")
