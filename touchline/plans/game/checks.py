"""Validation of pick and prediction requests before model scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from touchline.functions.features import TeamRecord
from touchline.functions.football import OUTCOMES
from touchline.operators.joins import add_membership_flag
from touchline.plans.requests import (
    INVALID,
    NO_USER,
    UNKNOWN_TEAM,
    get_active_user_ids,
    get_route_requests,
    with_permission,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

PICK_MATCH = "pick_match"
PICK_SEASON = "pick_season"
PREDICT_MATCH = "predict_match"
PREDICT_SEASON = "predict_season"
PICK_ROUTES = (PICK_MATCH, PICK_SEASON)
MATCH_ROUTES = (PICK_MATCH, PREDICT_MATCH)
MODEL_ROUTES = (*PICK_ROUTES, PREDICT_MATCH, PREDICT_SEASON)

OK = "ok"


def _has_valid_stats(stats_column: str) -> Column:
    """Check that all stats are non-null and that `played` does not cause a division by zero in rate features."""
    record = TeamRecord.prefixed(f"{stats_column}.")
    return sum(record[1:], record[0]).isNotNull() & (record.played != -1)


def _is_well_formed() -> Column:
    route = col("route")
    stats_valid = _has_valid_stats("team_stats") & when(
        route.isin(*MATCH_ROUTES),
        col("away_team_id").isNotNull() & _has_valid_stats("away_stats"),
    ).otherwise((col("team_stats.gf") != -1) & (col("team_stats.ga") != -1))
    pick_valid = (
        when(route == PICK_MATCH, col("predicted_outcome").isin(*OUTCOMES))
        .when(
            route == PICK_SEASON,
            col("predicted_points").isNotNull() & col("predicted_position").isNotNull(),
        )
        .otherwise(True)
    )
    return (col("team_id").isNotNull() & stats_valid & pick_valid).eqNullSafe(True)


def validate_requests(
    requests: DataFrame,
    routes: Sequence[str],
    teams: DataFrame,
    users: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated requests for `routes` with `route`, a validation `status` and the `keep` columns.

    Prediction requests need no active user, so `users` is only required for picks.
    """
    route = col("route")
    columns = dict.fromkeys(["route", "team_id", "away_team_id", *keep])
    flagged = get_route_requests(
        requests, routes, *columns, _is_well_formed().alias("well_formed")
    )
    flagged = add_membership_flag(flagged, "team_id", teams, "team_known")
    is_authorized = lit(True)
    teams_known = col("team_known")
    if set(routes) & set(PICK_ROUTES):
        flagged = with_permission(flagged, get_active_user_ids(users))
        is_authorized = col("permitted") | ~route.isin(*PICK_ROUTES)
    if set(routes) & set(MATCH_ROUTES):
        flagged = add_membership_flag(flagged, "away_team_id", teams, "away_known")
        teams_known &= col("away_known") | ~route.isin(*MATCH_ROUTES)
    status = (
        when(~is_authorized, NO_USER)
        .when(~col("well_formed"), INVALID)
        .when(~teams_known, UNKNOWN_TEAM)
        .otherwise(OK)
    )
    return flagged.select(
        *REQUEST_ORDER, "user_id", "route", status.alias("status"), *keep
    )


def model_request_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of every pick and prediction request, and write the rejected ones."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    requests = warehouse["api_requests"]
    validated = materialize(
        validate_requests(
            requests, MODEL_ROUTES, warehouse["teams"], warehouse["app_users"]
        )
    )
    warehouse.commit(
        replace={"model_requests_refused": validated.filter(col("status") != OK)}
    )
    return validated.select("request_id", "route", "status")
