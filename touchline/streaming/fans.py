"""Streaming updates to follow lists and follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from touchline.operators.joins import prepare_lookup_table
from touchline.plans.fans.follows import (
    FOLLOW_KEY,
    TARGET_KEY,
    follow_requests,
    deduplicate_follows,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Upsert, Warehouse
from touchline.streaming.runner import Changes, Pace, apply_increments, run_stream

# Skip the pushdown filter above this many users per batch, as nearly every file would be scanned anyway.
MAX_FANS_IN_FILTER = 10_000


def filter_to_changed_follows(
    requests: DataFrame, *tables: DataFrame
) -> list[DataFrame]:
    """Filter each table to the follow keys in `requests`.

    Large files are sorted by user, so predicate pushdown skips most rows.
    """
    changed_keys = prepare_lookup_table(requests.select(*FOLLOW_KEY).distinct())
    user_ids = [
        str(user_id)
        for (user_id,) in changed_keys.select("user_id")
        .distinct()
        .take(MAX_FANS_IN_FILTER + 1)
    ]
    user_filter = (
        f"user_id in ({', '.join(user_ids) or 'null'})"
        if len(user_ids) <= MAX_FANS_IN_FILTER
        else "true"
    )
    return [
        table.filter(user_filter).join(changed_keys, FOLLOW_KEY, "left_semi")
        for table in tables
    ]


def _compute_follow_states(
    requests: DataFrame, initial_follows: DataFrame
) -> DataFrame:
    """Compute the state of each follow key in `requests`, which must hold its full follow and unfollow history.

    `followed_at` is the time of the first follow request after the last unfollow. A follow in `initial_follows` that
    was never unfollowed keeps its original timestamp.
    """
    request_order = struct(*REQUEST_ORDER)
    is_follow = col("action") == "follow"
    last_unfollows = materialize(
        requests.groupBy(*FOLLOW_KEY).agg(
            F.max(when(~is_follow, request_order)).alias("off")
        )
    )
    never_unfollowed = col("off").isNull()
    next_follows = (
        requests.filter(is_follow)
        .join(last_unfollows, FOLLOW_KEY)
        .filter(never_unfollowed | (request_order > col("off")))
        .groupBy(*FOLLOW_KEY)
        .agg(F.min("received_at").alias("on"))
    )
    initially_following = col("at_start").isNotNull()
    keeps_initial_follow = initially_following & never_unfollowed
    return (
        last_unfollows.join(next_follows, FOLLOW_KEY, "left")
        .join(initial_follows, FOLLOW_KEY, "left")
        .select(
            *FOLLOW_KEY,
            when(keeps_initial_follow, col("followed_at"))
            .otherwise(col("on"))
            .alias("followed_at"),
            initially_following.alias("at_start"),
            (keeps_initial_follow | col("on").isNotNull()).alias("is_following"),
        )
    )


def _compute_count_increments(states: DataFrame, sign: int) -> DataFrame:
    """Return each follow's contribution to its target's counts, multiplied by `sign` (1 to add, -1 to retract)."""
    is_following = col("is_following")
    initially_following = col("at_start")
    conditions = {
        "n_followers": is_following,
        "n_gained": is_following & ~initially_following,
        "n_lost": initially_following & ~is_following,
    }
    return states.select(
        *TARGET_KEY,
        *[
            (condition.cast("bigint") * sign).alias(name)
            for name, condition in conditions.items()
        ],
    )


def stream_follower_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update `live_follows` and `live_follower_counts` from follow and unfollow requests.

    Each micro-batch recomputes only the affected follows and applies the deltas to the counts, which avoids
    recounting all of a popular team's followers.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    users = warehouse["app_users"]
    teams = warehouse["teams"]
    players = warehouse["players"]

    def build_follow_upserts(old_states: DataFrame, new_states: DataFrame) -> Changes:
        deltas = _compute_count_increments(new_states, 1).unionByName(
            _compute_count_increments(old_states, -1)
        )
        counts = apply_increments(
            warehouse.or_empty("live_follower_counts", like=deltas), deltas, TARGET_KEY
        )
        return {
            "live_follows": Upsert(new_states, FOLLOW_KEY),
            "live_follower_counts": Upsert(counts, TARGET_KEY),
        }

    def compute_batch_changes(batch_df: DataFrame) -> Changes:
        requests = materialize(follow_requests(batch_df, users, teams, players))
        valid_requests = requests.filter(
            "refusal is null and target_id is not null"
        ).drop("refusal")
        history = warehouse.or_empty("live_follow_requests", like=valid_requests)
        old_states, prior_requests = filter_to_changed_follows(
            valid_requests, warehouse["live_follows"], history
        )
        new_states = materialize(
            _compute_follow_states(
                valid_requests.unionByName(prior_requests),
                old_states.filter("at_start"),
            )
        )
        return {
            **build_follow_upserts(old_states, new_states),
            "live_follow_requests": Upsert(valid_requests, [*FOLLOW_KEY, "request_id"]),
            "live_follow_requests_refused": Upsert(
                requests.filter("refusal is not null"), ["request_id"]
            ),
        }

    if "live_follows" not in warehouse:
        initial_follows = materialize(
            deduplicate_follows(warehouse["user_follows"]).orderBy(*FOLLOW_KEY)
        )
        initial_follows = initial_follows.withColumns(
            {"at_start": lit(True), "is_following": lit(True)}
        )
        warehouse.commit(
            append=build_follow_upserts(initial_follows.limit(0), initial_follows)
        )
    request_stream = (
        warehouse.stream("api_requests", pace.max_files_per_batch)
        .filter(col("route").contains("follow_"))
        .select(*REQUEST_ORDER, "route", "user_id", "team_id", "player_id", "match_id")
    )
    run_stream(
        warehouse, "stream_follower_counts", request_stream, compute_batch_changes, pace
    )
    return warehouse["live_follower_counts"].filter("n_followers > 0 or n_lost > 0")
