"""Build the activity feed by fanning out results and goals to followers of the teams and players involved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from touchline.functions.football import GOAL, is_played, format_score
from touchline.operators.joins import fan_out, prepare_lookup_table, union_all
from touchline.operators.ordering import add_group_row_number
from touchline.plans.fans.feed_upkeep import BATCH_FEED, next_activity_id
from touchline.plans.fans.follows import FOLLOW_KEY, TARGET_KEY, normalise_follows
from touchline.plans.repeats import deduplicate_events
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

ITEM_KEY = ("activity_type", "related_match_id", "event_id")
_ITEM_COLUMNS = (
    "user_id",
    *ITEM_KEY,
    "related_team_id",
    "related_player_id",
    "created_at",
    "title",
)


def get_subscriptions(user_follows: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated follows of known users, with `last_login`. A null `since` means the follow always applied."""
    since = when(count("followed_at") == count("*"), F.min("followed_at"))
    follows = (
        normalise_follows(user_follows).groupBy(*FOLLOW_KEY).agg(since.alias("since"))
    )
    return materialize(follows.join(users.select("user_id", "last_login"), "user_id"))


def filter_relevant_followers(followers: DataFrame, news: DataFrame) -> DataFrame:
    """Keep only followers of the teams and players in `news`, so that a small batch shuffles few rows."""
    return materialize(
        followers.join(
            prepare_lookup_table(news.select(*TARGET_KEY).distinct()),
            TARGET_KEY,
            "left_semi",
        )
    )


def _audiences(team_id: str, secondary_type: str, secondary_id: str) -> Column:
    """Explode a row into two audiences: a team's followers, and a secondary target's who do not follow that team."""

    def build_audience(
        target_type: str, target_id: str, excluded_team_id: Column
    ) -> Column:
        target_columns = [
            lit(target_type).alias("target_type"),
            col(target_id).alias("target_id"),
        ]
        return struct(
            *target_columns, excluded_team_id.cast("bigint").alias("unless_team_id")
        )

    return inline(
        array(
            build_audience("team", team_id, lit(None)),
            build_audience(secondary_type, secondary_id, col(team_id)),
        )
    )


def build_result_news(matches: DataFrame) -> DataFrame:
    """Build one news row per played match and audience."""
    news = matches.filter(is_played()).select(
        lit("match_result").alias("activity_type"),
        col("match_id").alias("related_match_id"),
        col("match_date").alias("created_at"),
        concat(lit("Full time: "), format_score("-")).alias("title"),
        _audiences("home_team_id", "team", "away_team_id"),
    )
    return news.withColumn("related_team_id", col("target_id"))


def build_goal_news(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one news row per goal and audience, skipping unknown matches. `goals` must already be deduplicated."""
    minute_label = concat(lit("in minute "), col("event_minute").cast("string"))
    return goals.join(matches.select("match_id", "match_date"), "match_id").select(
        lit("goal").alias("activity_type"),
        col("match_id").alias("related_match_id"),
        "event_id",
        "event_minute",
        col("team_id").alias("related_team_id"),
        col("player_id").alias("related_player_id"),
        col("match_date").alias("created_at"),
        concat_ws(" ", lit("Goal"), minute_label).alias("title"),
        _audiences("team_id", "player", "player_id"),
    )


def build_edit_news(edits: DataFrame) -> DataFrame:
    """Build one news row per update and audience.

    Player updates have a `player_id`, plus a new `team_id` for transfers. All other rows are team updates.
    """
    is_team_update = col("player_id").isNull()
    title = (
        when(is_team_update, "Team news")
        .when(col("team_id").isNull(), "Player news")
        .otherwise("Transfer news")
    )
    return edits.select(
        when(is_team_update, "team_news")
        .otherwise("player_news")
        .alias("activity_type"),
        "request_id",
        col("team_id").alias("related_team_id"),
        col("player_id").alias("related_player_id"),
        col("received_at").alias("created_at"),
        title.alias("title"),
        _audiences("team_id", "player", "player_id"),
    )


def fan_out_news(news: DataFrame, followers: DataFrame) -> DataFrame:
    """Return one row per news item and user who was following at the time. `followers` comes from `get_subscriptions`.

    Only the secondary audience is checked for duplicate deliveries, so most of the feed is never shuffled.
    """

    def is_follow_active(since_column: str) -> Column:
        return col(since_column).isNull() | (col(since_column) <= col("created_at"))

    deliveries = fan_out(news, followers, TARGET_KEY).filter(is_follow_active("since"))
    team_follows = followers.filter(col("target_type") == "team").select(
        col("user_id").alias("fan"),
        col("target_id").alias("team"),
        col("since").alias("team_since"),
    )
    is_duplicate = (
        (col("fan") == col("user_id"))
        & (col("team") == col("unless_team_id"))
        & is_follow_active("team_since")
    )
    secondary_audience = deliveries.filter("unless_team_id is not null").join(
        team_follows, is_duplicate, "left_anti"
    )
    primary_audience = deliveries.filter("unless_team_id is null")
    return primary_audience.unionByName(secondary_audience).drop(
        *TARGET_KEY, "unless_team_id", "since"
    )


def build_full_feed(tables: Tables) -> DataFrame:
    """Fan out all match results and goals to followers."""
    matches = tables["league_matches"]
    goals = deduplicate_events(tables["match_events"].filter(col("event_type") == GOAL))
    news = materialize(
        union_all([build_goal_news(goals, matches), build_result_news(matches)])
    )
    return fan_out_news(
        news, get_subscriptions(tables["user_follows"], tables["app_users"])
    )


def to_feed_items(delivered: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Convert delivered news to unread feed items with ids the feed has not used. Write the result only once."""
    activity_id = monotonically_increasing_id() + next_activity_id(warehouse)
    return delivered.select(
        activity_id.alias("activity_id"), *_ITEM_COLUMNS, lit(False).alias("is_read")
    )


def activity_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed of results and goals for all users, with every item marked unread."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.commit(
        replace={BATCH_FEED: to_feed_items(build_full_feed(warehouse), warehouse)}
    )
    return warehouse[BATCH_FEED].select(*_ITEM_COLUMNS)


def unread_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's feed items since their last login, numbered newest first, with the unread count."""
    unread = (
        build_full_feed(Warehouse(spark, data_dir))
        .filter(col("last_login").isNull() | (col("last_login") < col("created_at")))
        .select("user_id", *ITEM_KEY, "created_at")
    )
    newest_first = [desc("created_at"), "related_match_id", "event_id"]
    ranked = add_group_row_number(
        unread, ["user_id"], newest_first, "feed_no", size="n_unread"
    )
    return ranked.select("user_id", "feed_no", *ITEM_KEY, "created_at", "n_unread")
