"""Live activity feed: fan out results, goals and admin edits to followers as they arrive.

All three streams append to `live_activity_feed`. Items are immutable and have stable ids. A late request can invalidate
an earlier request's items, which is recorded in `live_news`, and read times are stored in `live_feed_reads`. Read the
feed through `live_feed`, which applies both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from touchline.functions.football import GOAL, is_played
from touchline.functions.rules import FEED_RULES, any_violated, was_sent
from touchline.operators.components import find_reachable_superset
from touchline.operators.joins import (
    make_id_filter,
    add_membership_flag,
    prepare_lookup_table,
    union_all,
)
from touchline.operators.ordering import add_row_number
from touchline.plans.admin import patches
from touchline.plans.admin.entities import TEAM
from touchline.plans.fans.feed import (
    filter_relevant_followers,
    fan_out_news,
    build_edit_news,
    build_goal_news,
    build_result_news,
    get_subscriptions,
)
from touchline.plans.fans.feed_upkeep import LIVE_FEED as FEED
from touchline.plans.requests import APPLIED
from touchline.sources.schemas import EVENT_NATURAL_KEY, REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse, conform_to_schema
from touchline.streaming.once import (
    HORIZON_DAYS,
    WatermarkDeduplicator,
    filter_new_events,
)
from touchline.streaming.runner import Changes, Pace, run_stream

READS_TABLE = "live_feed_reads"
# Change log of retracted or restored items, for consumers that stream the feed's files.
REVISIONS_TABLE = f"{FEED}_revised"

FEED_SCHEMA = """activity_id bigint, user_id bigint, activity_type string, request_id bigint, related_match_id bigint,
    event_minute int, related_team_id bigint, related_player_id bigint, created_at timestamp_ntz, title string,
    is_read boolean"""

# Each stream has its own id range, split into one block per micro-batch.
_FIRST_IDS = {
    "stream_activity_feed": 1,
    "stream_result_feed": 2**61,
    "stream_news_feed": 2**62,
}
_IDS_PER_BATCH = 2**36


def compute_feed_changes(
    news: DataFrame, followers: DataFrame, first_id: int
) -> Changes:
    """Return unread feed items for `news`, numbered from `first_id`, and the news rows that fail validation."""
    news = materialize(news)
    is_invalid = any_violated(FEED_RULES)
    items = fan_out_news(
        news.filter(~is_invalid), filter_relevant_followers(followers, news)
    ).withColumn("is_read", lit(False))
    schema = StructType.fromDDL(FEED_SCHEMA)
    return {
        FEED: add_row_number(
            materialize(conform_to_schema(items, schema)),
            schema.names[1:],
            "activity_id",
            first_id,
        ),
        f"{FEED}_rejects": conform_to_schema(
            news.filter(is_invalid), schema
        ).distinct(),
    }


def _get_batch_start_id(warehouse: Warehouse, job: str) -> int:
    return _FIRST_IDS[job] + (warehouse.progress.get(job, -1) + 1) * _IDS_PER_BATCH


def get_current_items(
    warehouse: Warehouse, user_filter: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return non-retracted items with their current `is_read` and `read_at`, optionally filtered by user."""
    items = user_filter(warehouse[FEED])
    if "live_news" in warehouse:
        retracted_ids = prepare_lookup_table(
            warehouse["live_news"].filter("not stands").select("request_id")
        )
        items = (
            add_membership_flag(items, "request_id", retracted_ids, "withdrawn")
            .filter("not withdrawn")
            .drop("withdrawn")
        )
    reads = warehouse.or_empty(
        READS_TABLE,
        like=items.selectExpr("user_id", "activity_id", "created_at as read_at"),
    )
    items_with_reads = items.join(
        user_filter(reads), ["user_id", "activity_id"], "left"
    )
    return items_with_reads.withColumn("is_read", col("read_at").isNotNull()).select(
        *items.columns, "read_at"
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-retracted items that the feed streams wrote to `data_dir`, with their read state."""
    return get_current_items(Warehouse(spark, data_dir))


def _get_followers(warehouse: Warehouse) -> DataFrame:
    return get_subscriptions(warehouse["user_follows"], warehouse["app_users"])


def _deliver_results(
    warehouse: Warehouse,
    followers: DataFrame,
    pace: Pace,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    deduplicator = WatermarkDeduplicator(
        ("home_team_id", "away_team_id", "match_date"), "match_date", horizon_days
    )

    def compute_changes(batch: DataFrame) -> Changes:
        new_results = deduplicator.new_rows(
            batch, warehouse.get("live_announced_results")
        )
        feed_changes = compute_feed_changes(
            build_result_news(new_results),
            followers,
            _get_batch_start_id(warehouse, "stream_result_feed"),
        )
        return {**feed_changes, "live_announced_results": new_results}

    played_matches = warehouse.stream(
        "league_matches", pace.max_files_per_batch
    ).filter(is_played())
    result_stream = deduplicator.watch(
        played_matches.select(
            "match_id", *deduplicator.keys, "home_score", "away_score"
        )
    )
    run_stream(warehouse, "stream_result_feed", result_stream, compute_changes, pace)


def stream_result_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Append one live feed item per new result and follower of either team.

    Results are deduplicated by teams and match time, with a watermark of `horizon_days` bounding the streaming state.
    Rows behind the watermark are still processed unless they are already in `live_announced_results`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    _deliver_results(warehouse, _get_followers(warehouse), pace, horizon_days)
    results = warehouse["live_announced_results"].withColumnRenamed(
        "match_id", "related_match_id"
    )
    items = (
        warehouse[FEED]
        .filter(col("activity_type") == "match_result")
        .join(results, "related_match_id")
    )
    detail_columns = (
        "home_team_id",
        "away_team_id",
        "created_at",
        "related_team_id",
        "related_match_id",
        "title",
    )
    return items.select("user_id", *detail_columns)


def _deliver_goals(warehouse: Warehouse, followers: DataFrame, pace: Pace) -> None:
    matches = warehouse["league_matches"]

    def compute_changes(batch: DataFrame) -> Changes:
        new_goals = filter_new_events(batch, warehouse.get("live_announced_goals"))
        feed_changes = compute_feed_changes(
            build_goal_news(new_goals, matches),
            followers,
            _get_batch_start_id(warehouse, "stream_activity_feed"),
        )
        return {
            **feed_changes,
            "live_announced_goals": new_goals.select(*EVENT_NATURAL_KEY),
        }

    goal_stream = warehouse.stream("match_events", pace.max_files_per_batch).filter(
        col("event_type") == GOAL
    )
    run_stream(warehouse, "stream_activity_feed", goal_stream, compute_changes, pace)


def stream_activity_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate incoming goals and append one live feed item per goal and follower of its team or scorer."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _deliver_goals(warehouse, _get_followers(warehouse), pace)
    output_columns = (
        "user_id",
        "related_match_id",
        "event_minute",
        "related_player_id",
        "related_team_id",
        "created_at",
    )
    return (
        warehouse[FEED].filter(col("activity_type") == "goal").select(*output_columns)
    )


def _get_valid_updates(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the updates that pass all checks independent of other requests. Renames have a non-null `team_name`."""
    users = warehouse["app_users"]
    teams = warehouse["teams"]
    is_valid = col("status") == APPLIED
    team_updates = patches.validate_updates(batch, users, teams, TEAM).filter(is_valid)
    player_updates = patches.validate_player_updates(
        batch, users, warehouse["players"], teams
    ).filter(is_valid)
    sent_values = {
        field: when(was_sent(field), col(field)).alias(field)
        for field in ("team_name", "team_id")
    }
    return union_all(
        [
            team_updates.select(*REQUEST_ORDER, "team_id", sent_values["team_name"]),
            player_updates.select(*REQUEST_ORDER, "player_id", sent_values["team_id"]),
        ]
    )


def _find_rename_conflicts(
    renames: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Return the previous renames and stored teams that may conflict with `renames`, directly or transitively."""
    teams = warehouse["teams"]
    if "live_news" not in warehouse:
        return renames.limit(0), teams
    previous_renames = materialize(warehouse["live_news"].dropna(subset="team_name"))
    # A hash collision is harmless: it only causes an extra group of renames to be re-evaluated.
    team_name_edges = union_all(
        df.selectExpr("team_id", "xxhash64(team_name) as name")
        for df in (renames, previous_renames, teams)
    )
    connected_teams = find_reachable_superset(team_name_edges, renames)
    return previous_renames.join(connected_teams, "team_id", "left_semi"), teams.join(
        connected_teams, "team_id", "left_semi"
    )


def _deliver_news(warehouse: Warehouse, followers: DataFrame, pace: Pace) -> None:
    deduplicator = WatermarkDeduplicator(REQUEST_ORDER, "received_at")

    def compute_changes(batch: DataFrame) -> Changes:
        initial_status = {"stands": lit(None).cast("boolean"), "delivered": lit(False)}
        new_requests = deduplicator.new_rows(batch, warehouse.get("live_news"))
        edits = materialize(
            _get_valid_updates(new_requests, warehouse).withColumns(initial_status)
        )
        renames = edits.dropna(subset="team_name")
        conflicts = edits.select("request_id").limit(0)
        if not renames.isEmpty():
            previous_renames, teams = _find_rename_conflicts(renames, warehouse)
            edits = materialize(edits.unionByName(previous_renames))
            conflicts = patches.name_clashes(edits.dropna(subset="team_name"), teams)
        is_active = ~col("clash")
        flagged_edits = add_membership_flag(edits, "request_id", conflicts, "clash")
        changed_edits = materialize(
            flagged_edits.filter(~is_active.eqNullSafe(col("stands"))).withColumn(
                "stands", is_active
            )
        )
        news = build_edit_news(changed_edits.filter("stands and not delivered"))
        status_updates = changed_edits.withColumn(
            "delivered", expr("delivered or stands")
        ).drop("clash")
        feed_changes = compute_feed_changes(
            news, followers, _get_batch_start_id(warehouse, "stream_news_feed")
        )
        revised_ids = changed_edits.filter("delivered").select("request_id")
        if not revised_ids.isEmpty():
            feed_changes = {
                **feed_changes,
                REVISIONS_TABLE: make_id_filter(revised_ids)(warehouse[FEED]),
            }
        return {**feed_changes, "live_news": Upsert(status_updates, REQUEST_ORDER)}

    request_stream = warehouse.stream("api_requests", pace.max_files_per_batch)
    update_stream = deduplicator.watch(
        request_stream.filter(col("route").isin("update_team", "update_player"))
    )
    run_stream(warehouse, "stream_news_feed", update_stream, compute_changes, pace)


def stream_news_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append one live feed item per incoming team or player update and follower of that team or player.

    Only renames depend on each other. A new rename triggers re-evaluation of the renames connected to it through teams
    requesting the same names; all other updates are final.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    _deliver_news(warehouse, _get_followers(warehouse), pace)
    detail_columns = (
        "activity_type",
        "related_team_id",
        "related_player_id",
        "created_at",
        "title",
    )
    return (
        get_current_items(warehouse)
        .dropna(subset="request_id")
        .select("user_id", "request_id", "activity_id", *detail_columns)
    )


# Streams that write to the feed. Each takes a warehouse, the result of `get_subscriptions` and a trigger config.
PRODUCERS = (_deliver_results, _deliver_goals, _deliver_news)
