"""Process follow requests and list the teams and players that each user follows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.operators.joins import union_all
from touchline.operators.merge import deduplicate_by_key
from touchline.operators.ordering import add_group_row_number, add_running_aggregates
from touchline.plans.requests import (
    APPLIED,
    NO_USER,
    UNKNOWN_TARGET,
    RequestLedger,
    get_active_user_ids,
    route_action,
    route_entity,
    get_route_requests,
    target_id,
    with_permission,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

TARGET_TYPES = ("team", "player")
TARGET_KEY = ["target_type", "target_id"]
FOLLOW_KEY = ["user_id", *TARGET_KEY]


def normalise_follows(user_follows: DataFrame) -> DataFrame:
    """Unpivot the `team_id` and `player_id` columns into `target_type` and `target_id`."""
    targets = [
        struct(lit(kind).alias("target_type"), col(f"{kind}_id").alias("target_id"))
        for kind in TARGET_TYPES
    ]
    return user_follows.select(
        "user_id", inline(array(*targets)), "followed_at"
    ).dropna(subset="target_id")


def deduplicate_follows(user_follows: DataFrame) -> DataFrame:
    """Deduplicate follows by user and target, keeping the earliest non-null `followed_at`."""
    return (
        normalise_follows(user_follows)
        .groupBy(*FOLLOW_KEY)
        .agg(F.min("followed_at").alias("followed_at"))
    )


def to_follow_table(follows: DataFrame) -> DataFrame:
    """Convert follows back to the `user_follows` schema. The inverse of `normalise_follows`."""
    targets = [
        when(col("target_type") == kind, col("target_id")).alias(f"{kind}_id")
        for kind in TARGET_TYPES
    ]
    return follows.select("user_id", *targets, "followed_at")


def follow_requests(
    requests: DataFrame,
    users: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    actions: Sequence[str] = ("follow", "unfollow"),
) -> DataFrame:
    """Return follow requests with their `action`, target and any `refusal` that does not depend on other requests."""
    routes = [f"{action}_{kind}" for action in actions for kind in TARGET_TYPES]
    target_cols = [route_entity().alias("target_type"), target_id().alias("target_id")]
    parsed = with_permission(
        get_route_requests(
            requests, routes, route_action().alias("action"), *target_cols
        ),
        get_active_user_ids(users),
    )
    # Join both target types at once: consecutive joins on the same id would prevent Spark from splitting a skewed key.
    known_targets = union_all(
        table.select(
            lit(kind).alias("target_type"),
            col(f"{kind}_id").alias("target_id"),
            lit(1).alias("known"),
        )
        for kind, table in zip(TARGET_TYPES, (teams, players))
    )
    follows_unknown_target = (col("action") == "follow") & col("known").isNull()
    rejection_reason = when(~col("permitted"), NO_USER).when(
        follows_unknown_target, UNKNOWN_TARGET
    )
    return parsed.join(known_targets, TARGET_KEY, "left").select(
        *REQUEST_ORDER, *FOLLOW_KEY, "action", rejection_reason.alias("refusal")
    )


def with_prior_state(requests: DataFrame, existing_follows: DataFrame) -> DataFrame:
    """Add `is_following`, the state just before each request.

    Follow and unfollow both overwrite the state, so only the latest preceding one matters.
    """
    action = col("action")
    state_change = when(
        action != "check", struct(*REQUEST_ORDER, (action == "follow").alias("on"))
    )
    return (
        add_running_aggregates(
            requests, FOLLOW_KEY, REQUEST_ORDER, maxima={"last_switch": state_change}
        )
        .join(
            existing_follows.select(*FOLLOW_KEY, lit(True).alias("stored")),
            FOLLOW_KEY,
            "left",
        )
        .select(
            *requests.columns,
            coalesce("last_switch.on", "stored", lit(False)).alias("is_following"),
        )
    )


def validate_follows(requests: DataFrame, existing_follows: DataFrame) -> DataFrame:
    """Replace `refusal` with a final `status` in the output of `follow_requests`. Reads `requests` twice."""
    is_follow_request = col("action") == "follow"
    is_following = col("is_following")
    status = (
        when(is_follow_request & is_following, "already_following")
        .when(~is_follow_request & ~is_following, "not_following")
        .otherwise(APPLIED)
    )
    valid = with_prior_state(
        requests.filter("refusal is null").drop("refusal"), existing_follows
    )
    rejected = requests.filter("refusal is not null").withColumnRenamed(
        "refusal", "status"
    )
    return valid.withColumn("status", status).drop("is_following").unionByName(rejected)


def apply_follow_changes(
    existing_follows: DataFrame, validated: DataFrame
) -> DataFrame:
    """Upsert or delete each follow according to its latest applied request."""
    latest_changes = deduplicate_by_key(
        validated.filter(col("status") == APPLIED),
        FOLLOW_KEY,
        REQUEST_ORDER,
        last=["action", "received_at"],
    )
    upserts = latest_changes.filter(col("action") == "follow").select(
        *FOLLOW_KEY, col("received_at").alias("followed_at")
    )
    return existing_follows.join(latest_changes, FOLLOW_KEY, "left_anti").unionByName(
        upserts
    )


def follow_requests_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed follow and unfollow requests, and return all follows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "follow_requests")
    existing_follows = materialize(deduplicate_follows(warehouse["user_follows"]))
    requests = follow_requests(
        ledger.unseen(),
        warehouse["app_users"],
        warehouse["teams"],
        warehouse["players"],
    )
    validated = materialize(validate_follows(materialize(requests), existing_follows))
    is_applied = col("status") == APPLIED
    follows = apply_follow_changes(existing_follows, validated)
    follows_by_type = {
        f"user_follows_{kind}s": to_follow_table(
            follows.filter(col("target_type") == kind)
        )
        for kind in TARGET_TYPES
    }
    ledger.commit(
        validated.filter(is_applied),
        validated.filter(~is_applied),
        replace=follows_by_type,
        link={"user_follows": list(follows_by_type)},
    )
    return normalise_follows(warehouse["user_follows"])


def follow_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time follow state for each check request from an active user."""
    tables = Warehouse(spark, data_dir)
    actions = ("follow", "unfollow", "check")
    requests = follow_requests(
        tables["api_requests"],
        tables["app_users"],
        tables["teams"],
        tables["players"],
        actions,
    )
    return (
        with_prior_state(
            requests.filter("refusal is null"),
            materialize(deduplicate_follows(tables["user_follows"])),
        )
        .filter(col("action") == "check")
        .select("request_id", *FOLLOW_KEY, "is_following")
    )


def rank_follows(
    user_follows: DataFrame, users: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Rank deduplicated follows by target id per user and target type, excluding unknown users and targets."""
    targets = union_all(
        table.select(lit(kind), f"{kind}_id", name_col).toDF(*TARGET_KEY, "target_name")
        for kind, table, name_col in (
            ("team", teams, "team_name"),
            ("player", players, "full_name"),
        )
    )
    valid_follows = (
        deduplicate_follows(user_follows)
        .join(users, "user_id", "left_semi")
        .join(targets, TARGET_KEY)
    )
    ranked = add_group_row_number(
        valid_follows,
        ["user_id", "target_type"],
        ["target_id"],
        "list_no",
        size="list_size",
    )
    return ranked.select(
        *FOLLOW_KEY, "target_name", "followed_at", "list_no", "list_size"
    )


def follow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's followed teams and players, one row per follow, so that lists can be of any length.

    Each row has the earliest non-null `followed_at`. Users who follow no known team or player are omitted.
    """
    tables = Warehouse(spark, data_dir)
    return rank_follows(
        tables["user_follows"], tables["app_users"], tables["teams"], tables["players"]
    )


def followed_teams_and_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with arrays of the ids and names of their followed teams and players.

    A user's arrays must fit in a single row. `follow_lists` has no such limit.
    """
    tables = Warehouse(spark, data_dir)
    users = tables["app_users"].select("user_id")
    array_cols = []
    for kind, table, name_col in (
        ("team", "teams", "team_name"),
        ("player", "players", "full_name"),
    ):
        key = f"{kind}_id"
        followed = (
            tables["user_follows"]
            .select("user_id", key)
            .join(tables[table].select(key, name_col), key)
            .groupBy("user_id")
            .agg(sort_array(collect_set(struct(key, name_col))).alias(kind))
        )
        users = users.join(followed, "user_id", "left")
        array_cols += [
            coalesce(f"{kind}.{key}", array()).alias(f"{kind}_ids"),
            coalesce(f"{kind}.{name_col}", array()).alias(f"{kind}_names"),
        ]
    return users.select("user_id", *array_cols)
