"""Track the read state of live feed items and each user's unread count.

The site stores no read receipts, so visits (any request from a user) serve as a proxy. An item is marked read at the
user's next visit, provided it falls within the read window. Items and visits are separate streams and either can be
arbitrarily late, which rules out a watermarked stream-stream join. Both are stored in tables instead, and each batch
re-evaluates only its own users' items within the batch's time range, extended by the read window.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    when,
)

from touchline.operators.joins import make_id_filter, prepare_lookup_table, union_all
from touchline.operators.ordering import add_running_aggregates
from touchline.plans.fans.feed import get_subscriptions
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse
from touchline.streaming.feed import (
    FEED,
    PRODUCERS,
    READS_TABLE,
    REVISIONS_TABLE,
    get_current_items,
)
from touchline.streaming.runner import (
    Changes,
    Pace,
    run_stream,
    run_streams_concurrently,
)

READ_WITHIN_HOURS = 168

VISITS = "live_visits"
UNREAD_COUNTS = "live_unread_counts"


def first_visits(moments: DataFrame, visits: DataFrame, within: Column) -> DataFrame:
    """Forward as-of join `moments` to `visits` by `user_id` with tolerance `within`, adding the visit time as `read_at`.

    Both inputs have their timestamp in `at`, and unmatched rows are dropped. The inputs are unioned into one timeline
    to avoid joining each row to all of the user's visits.
    """
    timeline = union_all(
        [
            moments.withColumn("is_visit", lit(False)),
            visits.withColumn("is_visit", lit(True)),
        ]
    )
    descending_order = [desc("at"), "is_visit"]
    visit_time = when(col("is_visit"), col("at"))
    with_next_visit = add_running_aggregates(
        materialize(timeline.distinct()),
        ["user_id"],
        descending_order,
        minima={"read_at": visit_time},
    )
    return with_next_visit.filter(
        ~col("is_visit") & (col("read_at") <= col("at") + within)
    ).drop("is_visit")


def _filter_to_read_window(
    items: DataFrame, visits: DataFrame, time_ranges: DataFrame, within: Column
) -> DataFrame:
    """Keep the items in each user's time range, from `within` before their first visit up to their last visit."""
    visit_ranges = visits.groupBy("user_id").agg(
        (F.min("at") - within).alias("earliest"), F.max("at").alias("latest")
    )
    bounds = greatest("since", "earliest").alias("since"), least(
        "until", "latest"
    ).alias("until")
    read_windows = prepare_lookup_table(
        visit_ranges.join(time_ranges, "user_id").select("user_id", *bounds)
    )
    return materialize(
        items.join(read_windows, "user_id")
        .filter("at between since and until")
        .select(*items.columns)
    )


def compute_read_state_changes(
    batch: DataFrame, warehouse: Warehouse, hours: int
) -> Changes:
    """Return the changes to visits, read times and unread counts for a batch of `user_id`, `at` and `is_visit` rows.

    Only the user and timestamp of incoming items are used. The items themselves are read from the committed feed, so
    duplicate files and files from uncommitted batches are harmless.
    """
    within = expr(f"interval {hours:d} hours")
    bounds = (F.min("at") - within).alias("since"), F.max("at").alias("until")
    time_ranges = prepare_lookup_table(batch.groupBy("user_id").agg(*bounds))
    user_filter = make_id_filter(time_ranges.select("user_id"))
    visits = materialize(batch.filter("is_visit").select("user_id", "at").distinct())
    stored_visits = user_filter(warehouse.or_empty(VISITS, like=visits)).join(
        time_ranges, "user_id"
    )
    stored_visits = stored_visits.filter(
        col("at").between(col("since"), col("until") + within)
    ).select(*visits.columns)

    items = get_current_items(warehouse, user_filter).selectExpr(
        "user_id", "activity_id", "created_at as at", "read_at as was"
    )
    all_visits = visits.union(stored_visits)
    candidate_items = _filter_to_read_window(items, all_visits, time_ranges, within)
    read_times = first_visits(
        candidate_items.select(*visits.columns), all_visits, within
    )
    read_updates = materialize(
        candidate_items.join(read_times, visits.columns).filter("not read_at <=> was")
    )
    unread_contributions = [
        items.selectExpr("user_id", "int(was is null) as unread"),
        read_updates.selectExpr("user_id", "-int(was is null) as unread"),
        batch.filter("not is_visit").selectExpr("user_id", "0 as unread"),
    ]
    item_key = ["user_id", "activity_id"]
    return {
        VISITS: visits.sortWithinPartitions(*visits.columns),
        READS_TABLE: Upsert(
            read_updates.select(*item_key, "read_at").sortWithinPartitions(*item_key),
            item_key,
        ),
        UNREAD_COUNTS: Upsert(
            union_all(unread_contributions)
            .groupBy("user_id")
            .agg(F.sum("unread").alias("n_unread")),
            ["user_id"],
        ),
    }


def track_reads(
    warehouse: Warehouse, pace: Pace, hours: int = READ_WITHIN_HOURS
) -> None:
    """Update read state by streaming API requests and the files of added, removed or restored feed items."""
    table_names = ",".join([FEED, f"{FEED}_removed", REVISIONS_TABLE])
    reader = warehouse.spark.readStream.schema(
        "user_id bigint, created_at timestamp_ntz"
    )
    item_stream = reader.parquet(f"{warehouse.output_dir}/{{{table_names}}}/*")
    request_stream = warehouse.stream("api_requests", pace.max_files_per_batch).dropna(
        subset="user_id"
    )
    combined_stream = item_stream.selectExpr(
        "user_id", "created_at as at", "false as is_visit"
    ).union(request_stream.selectExpr("user_id", "received_at", "true"))
    run_stream(
        warehouse,
        "stream_feed_read_state",
        combined_stream,
        lambda batch: compute_read_state_changes(batch, warehouse, hours),
        pace,
    )


def stream_feed_read_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    hours: int = READ_WITHIN_HOURS,
) -> DataFrame:
    """Run all live feed streams, updating read flags and `live_unread_counts` as items and visits arrive.

    An item is marked read at the user's first request within `hours` after its creation; `live_feed` exposes the flags.
    Return the read state grouped by user, activity type and creation time, with each user's unread count.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    followers = get_subscriptions(warehouse["user_follows"], warehouse["app_users"])
    producers = [partial(producer, warehouse, followers) for producer in PRODUCERS]
    run_concurrently(
        spark,
        *[partial(producer, replace(pace, interval=None)) for producer in producers],
    )
    if pace.interval:
        run_streams_concurrently(
            spark, pace, partial(track_reads, warehouse, hours=hours), *producers
        )
    else:
        track_reads(warehouse, pace, hours)
    read_states = (
        get_current_items(warehouse)
        .groupBy("user_id", "activity_type", "created_at")
        .agg(
            count("*").alias("n_items"),
            bool_and("is_read").alias("is_read"),
            F.max("read_at").alias("read_at"),
        )
    )
    return materialize(read_states).join(
        prepare_lookup_table(warehouse[UNREAD_COUNTS]), "user_id"
    )
