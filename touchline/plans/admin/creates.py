"""Create teams, players and matches from admin requests.

Each job appends the new rows with newly assigned ids, records rejected requests separately with their `status`, and
returns one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from touchline.functions.rules import NEW_MATCH_RULES, any_violated
from touchline.operators.joins import add_membership_flag
from touchline.operators.merge import deduplicate_by_key, assign_new_ids
from touchline.plans.admin.entities import MATCH, PLAYER, TEAM, Entity
from touchline.plans.requests import (
    CREATED,
    FORBIDDEN,
    INVALID,
    NAME_TAKEN,
    UNKNOWN_SEASON,
    UNKNOWN_TEAM,
    RequestLedger,
    get_admin_ids,
    get_route_requests,
    with_permission,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse


def prevalidate_new_teams(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return create_team requests with a `status` from permission and field checks, ignoring name conflicts."""
    creates_df = with_permission(
        get_route_requests(requests, ["create_team"], *TEAM.sent_values()),
        get_admin_ids(users),
    )
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(any_violated(TEAM.rules), INVALID)
        .otherwise(CREATED)
    )
    return creates_df.withColumn("status", status).drop("permitted")


def validate_new_teams(
    requests: DataFrame, users: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return create_team requests with their `status`. Only the first valid request for an unused name is accepted."""
    prevalidated_df = materialize(prevalidate_new_teams(requests, users))
    is_valid = col("status") == CREATED
    earliest_df = deduplicate_by_key(
        prevalidated_df.filter(is_valid),
        ["team_name"],
        REQUEST_ORDER,
        first=["request_id"],
    )
    accepted_df = earliest_df.join(teams, "team_name", "left_anti").select("request_id")
    status = when(is_valid & ~col("won"), NAME_TAKEN).otherwise(col("status"))
    return (
        add_membership_flag(prevalidated_df, "request_id", accepted_df, "won")
        .withColumn("status", status)
        .drop("won")
    )


def validate_new_players(
    requests: DataFrame, users: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return create_player requests with their `status`. The player's team is optional."""
    creates_df = with_permission(
        get_route_requests(requests, ["create_player"], *PLAYER.sent_values()),
        get_admin_ids(users),
    )
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(any_violated(PLAYER.rules), INVALID)
        .when(col("team_id").isNotNull() & ~col("team_known"), UNKNOWN_TEAM)
        .otherwise(CREATED)
    )
    return (
        add_membership_flag(creates_df, "team_id", teams, "team_known")
        .withColumn("status", status)
        .drop("permitted", "team_known")
    )


def validate_new_matches(
    requests: DataFrame, users: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return create_match requests with their `status`. Duplicates of existing matches are allowed."""
    id_cols = ["season_id", col("team_id").alias("home_team_id"), "away_team_id"]
    creates_df = with_permission(
        get_route_requests(requests, ["create_match"], *id_cols, *MATCH.sent_values()),
        get_admin_ids(users),
    )
    creates_df = add_membership_flag(creates_df, "home_team_id", teams, "home_known")
    creates_df = add_membership_flag(creates_df, "away_team_id", teams, "away_known")
    creates_df = add_membership_flag(creates_df, "season_id", seasons, "season_known")
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(any_violated(NEW_MATCH_RULES), INVALID)
        .when(~col("home_known") | ~col("away_known"), UNKNOWN_TEAM)
        .when(~col("season_known"), UNKNOWN_SEASON)
        .otherwise(CREATED)
    )
    return creates_df.withColumn("status", status).drop(
        "permitted", "home_known", "away_known", "season_known"
    )


def _apply_creates(
    warehouse: Warehouse, ledger: RequestLedger, entity: Entity, validated_df: DataFrame
) -> DataFrame:
    validated_df = materialize(validated_df)
    is_created = col("status") == CREATED
    created_df = assign_new_ids(
        validated_df.filter(is_created),
        warehouse[entity.table],
        entity.key,
        REQUEST_ORDER,
    )
    ledger.commit(
        created_df, validated_df.filter(~is_created), append={entity.table: created_df}
    )
    return ledger.seen()


def team_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create teams from admin requests, rejecting invalid values and duplicate names."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "team_create")
    validated_df = validate_new_teams(
        ledger.unseen(), warehouse["app_users"], warehouse["teams"]
    )
    output_cols = ("team_name", "founded_year", "stadium_name", "city")
    return _apply_creates(warehouse, ledger, TEAM, validated_df).select(
        "request_id", *output_cols, "status"
    )


def player_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create players from admin requests after validating their fields and team."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "player_create")
    validated_df = validate_new_players(
        ledger.unseen(), warehouse["app_users"], warehouse["teams"]
    )
    output_cols = ("full_name", "player_position", "shirt_number", "team_id")
    return _apply_creates(warehouse, ledger, PLAYER, validated_df).select(
        "request_id", *output_cols, "status"
    )


def match_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create matches from admin requests after validating their fields, teams and season.

    The returned match columns are null for rejected requests.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "match_create")
    validated_df = validate_new_matches(
        ledger.unseen(),
        warehouse["app_users"],
        warehouse["teams"],
        warehouse["seasons"],
    )
    dtypes = dict(warehouse["league_matches"].dtypes)
    output_cols = (
        "season_id",
        "home_team_id",
        "away_team_id",
        "match_date",
        "home_score",
        "away_score",
        "home_xg",
        "away_xg",
    )
    exprs = [
        when(col("status") == CREATED, col(name).try_cast(dtypes[name])).alias(name)
        for name in output_cols
    ]
    return _apply_creates(warehouse, ledger, MATCH, validated_df).select(
        "request_id", "status", *exprs
    )
