"""Apply partial updates from admins. Only submitted fields change, and one invalid value rejects the whole request.

Each job writes the updated table, records rejected requests separately with their `status`, and returns every row's
editable fields with `n_applied`, the number of requests applied to that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    when,
    zeroifnull,
)

from touchline.functions.rules import any_sent_field_violated, was_sent
from touchline.operators.claims import find_rejected_claims
from touchline.operators.joins import add_membership_flag
from touchline.operators.merge import apply_partial_updates
from touchline.plans.admin.entities import MATCH, PLAYER, TEAM, Entity
from touchline.plans.by_season import by_season
from touchline.plans.requests import (
    APPLIED,
    FORBIDDEN,
    INVALID,
    NAME_TAKEN,
    UNKNOWN_TARGET,
    UNKNOWN_TEAM,
    RequestLedger,
    get_admin_ids,
    get_route_requests,
    with_permission,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse, conform_to_schema


def validate_updates(
    requests: DataFrame, users: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    """Return update requests for `entity` with a `status` from permission, field and target existence checks."""
    updates_df = get_route_requests(
        requests,
        [f"update_{entity.name}"],
        entity.key,
        "sent_fields",
        *entity.sent_values(),
    )
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(any_sent_field_violated(entity.rules), INVALID)
        .when(~col("known"), UNKNOWN_TARGET)
        .otherwise(APPLIED)
    )
    flagged_df = add_membership_flag(
        with_permission(updates_df, get_admin_ids(users)), entity.key, target, "known"
    )
    return flagged_df.withColumn("status", status).drop("permitted", "known")


def _reject_where(validated_df: DataFrame, condition: Column, status: str) -> DataFrame:
    return validated_df.withColumn(
        "status", when(condition, status).otherwise(col("status"))
    )


def select_renames(validated_df: DataFrame) -> DataFrame:
    """Return team updates that set `team_name` and have passed validation so far."""
    return validated_df.filter((col("status") == APPLIED) & was_sent("team_name"))


def name_clashes(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the ids of requests whose `team_name` belongs to another team at the time of the request.

    A request with a null `team_id` is for a new team, and one with a null name releases the team's current name.
    """
    team_key = col("team_id").cast("string")
    names = array_compact(array("team_name"))
    owner = coalesce(team_key, concat(lit("request "), "request_id"))
    return find_rejected_claims(
        requests.withColumns({"owner": owner, "names": names}),
        teams.withColumns({"owner": team_key, "names": names}),
    )


def reject_name_conflicts(
    validated_df: DataFrame, conflicts_df: DataFrame
) -> DataFrame:
    """Reject the requests found by `name_clashes` with status `NAME_TAKEN`."""
    return _reject_where(
        add_membership_flag(validated_df, "request_id", conflicts_df, "clash"),
        col("clash"),
        NAME_TAKEN,
    ).drop("clash")


def validate_team_updates(
    requests: DataFrame, users: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return update_team requests with their `status`. A rename is rejected while another team uses the name."""
    validated_df = materialize(validate_updates(requests, users, teams, TEAM))
    return reject_name_conflicts(
        validated_df, name_clashes(select_renames(validated_df), teams)
    )


def validate_player_updates(
    requests: DataFrame, users: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return update_player requests with their `status`. A transfer's `team_id` must exist in `teams` or be null."""
    validated_df = add_membership_flag(
        validate_updates(requests, users, players, PLAYER),
        "team_id",
        teams,
        "team_known",
    )
    is_transfer = (
        (col("status") == APPLIED) & was_sent("team_id") & col("team_id").isNotNull()
    )
    return _reject_where(
        validated_df, is_transfer & ~col("team_known"), UNKNOWN_TEAM
    ).drop("team_known")


def apply_patches(
    target: DataFrame, validated_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return `target` with the accepted updates applied."""
    applied_df = validated_df.filter(col("status") == APPLIED)
    return conform_to_schema(
        apply_partial_updates(
            target, applied_df, entity.key, entity.fields, REQUEST_ORDER
        ),
        target.schema,
    )


def _commit_updates(
    warehouse: Warehouse, ledger: RequestLedger, entity: Entity, validated_df: DataFrame
) -> DataFrame:
    validated_df = materialize(validated_df)
    is_applied = col("status") == APPLIED
    updated = {
        entity.table: apply_patches(warehouse[entity.table], validated_df, entity)
    }
    ledger.commit(
        validated_df.filter(is_applied),
        validated_df.filter(~is_applied),
        replace=by_season(warehouse, updated, arrange=False),
    )
    return (
        warehouse[entity.table]
        .join(ledger.accepted().groupBy(entity.key).count(), entity.key, "left")
        .select(entity.key, *entity.fields, zeroifnull("count").alias("n_applied"))
    )


def team_patch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admins' team updates in order, keeping team names unique throughout."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "team_patch")
    validated_df = validate_team_updates(
        ledger.unseen(), warehouse["app_users"], warehouse["teams"]
    )
    return _commit_updates(warehouse, ledger, TEAM, validated_df)


def player_patch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admins' player updates and transfers in order."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "player_patch")
    validated_df = validate_player_updates(
        ledger.unseen(),
        warehouse["app_users"],
        warehouse["players"],
        warehouse["teams"],
    )
    return _commit_updates(warehouse, ledger, PLAYER, validated_df)


def match_patch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admins' corrections to match dates, scores, expected goals and attendance in order.

    If the matches are partitioned by season, only the changed seasons are rewritten.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ledger = RequestLedger(warehouse, "match_patch")
    validated_df = validate_updates(
        ledger.unseen(), warehouse["app_users"], warehouse["league_matches"], MATCH
    )
    return _commit_updates(warehouse, ledger, MATCH, validated_df)
