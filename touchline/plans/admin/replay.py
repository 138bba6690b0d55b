"""Rebuild the database from its latest dumps and the request log, with the same result as sequential processing.

A request-by-request replay cannot be distributed. However, requests only affect other request types through which rows
exist at request time, and that dependency is one-way: from users and teams to players and matches, then to follows
and picks. Each table is therefore replayed in bulk, in that order, and passes its row lifetimes downstream. An id that
does not exist at request time is masked, and the request is then validated as usual. Ids are never reused, so deletes
can be cascaded once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from touchline.functions.football import MATCH_OUTCOME
from touchline.models.match import MatchModel
from touchline.models.season import SeasonModel
from touchline.operators.cascade import cascade, tables_after
from touchline.operators.joins import (
    add_membership_flag,
    prepare_lookup_table,
    have_same_rows,
    union_all,
)
from touchline.operators.merge import assign_new_ids
from touchline.operators.ordering import top_n_per_group
from touchline.plans.admin import creates, patches
from touchline.plans.admin.deletes import delete_requests
from touchline.plans.admin.entities import MATCH, PLAYER, TEAM
from touchline.plans.by_season import by_season
from touchline.plans.fans import accounts, feed_upkeep, follows
from touchline.plans.forecasts.training import load_models
from touchline.plans.game import picks
from touchline.plans.game.checks import OK, PICK_ROUTES, validate_requests
from touchline.plans.game.cooldown import judge_picks, get_valid_picks
from touchline.plans.game.leaderboard import leaderboard
from touchline.plans.requests import APPLIED, CREATED, FORBIDDEN, UNKNOWN_TARGET
from touchline.session import run_concurrently
from touchline.sources.schemas import DATABASE_TABLES, REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse, as_table, conform_to_schema

MISSING_ID_SENTINEL = -(2**63)


class ReplayResult(NamedTuple):
    """A replayed table: all rows including deleted ones, request statuses, and row lifetimes (`born` to `died`).

    Rows that exist throughout the replay have no entry in `lifetimes`.
    """

    rows: DataFrame
    verdicts: DataFrame
    lifetimes: DataFrame


def _request_order_key() -> Column:
    return struct(*REQUEST_ORDER)


def _mask_inactive_ids(
    requests: DataFrame, lifetimes: DataFrame, *id_columns: str
) -> DataFrame:
    """Replace ids with `MISSING_ID_SENTINEL` where the row is not yet created or already deleted at request time."""
    is_inactive = (_request_order_key() < col("born")) | (
        _request_order_key() > col("died")
    )
    for column in id_columns:
        with_lifetime = requests.join(
            lifetimes.withColumnRenamed("id", column), column, "left"
        )
        requests = with_lifetime.withColumn(
            column, when(is_inactive, MISSING_ID_SENTINEL).otherwise(col(column))
        )
        requests = requests.drop("born", "died")
    return requests


def _filter_by_routes(log: DataFrame, *routes: str) -> DataFrame:
    return log.filter(col("route").isin(*routes))


def _union_statuses(*validated_dfs: DataFrame) -> DataFrame:
    return union_all(df.select("request_id", "status") for df in validated_dfs)


def _assign_created_ids(
    validated: DataFrame, existing: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Return the successful create requests, each assigned its reserved id.

    If no id was reserved, or an existing or earlier row already uses it, a new id is allocated above the highest
    existing or reserved id.
    """
    key = existing.columns[0]
    created, reserved_ids = (
        validated.filter(col("status") == CREATED).drop(key),
        reserved_ids.select("request_id", key).dropna(),
    )
    candidates = created.join(reserved_ids, "request_id").join(
        existing, key, "left_anti"
    )
    with_reserved_ids = materialize(
        top_n_per_group(candidates, [key], REQUEST_ORDER, 1, "_place").drop("_place")
    )
    used_ids = union_all(df.select(key) for df in (existing, reserved_ids))
    with_new_ids = assign_new_ids(
        created.join(with_reserved_ids, "request_id", "left_anti"),
        used_ids,
        key,
        REQUEST_ORDER,
    )
    return with_reserved_ids.unionByName(with_new_ids)


def _initial_lifetimes(created: DataFrame, key: str) -> DataFrame:
    null_order_key = when(lit(False), _request_order_key())
    return created.select(
        col(key).alias("id"),
        _request_order_key().alias("born"),
        null_order_key.alias("died"),
    )


def _deletion_times(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.filter("died is not null").select("id", "died")


def _replay_deletes(
    deletes: DataFrame,
    existing: DataFrame,
    created: DataFrame,
    cascaded_deletes: Sequence[DataFrame] = (),
) -> ReplayResult:
    """Append the `created` rows to a table and end each row's lifetime at its earliest valid or cascaded delete."""
    rows = existing.unionByName(conform_to_schema(created, existing.schema))
    initial_lifetimes = _initial_lifetimes(created, existing.columns[0])
    deletes = materialize(add_membership_flag(deletes, "target_id", rows, "known"))
    target_exists = col("known") & (col("target_id") != MISSING_ID_SENTINEL)
    valid_deletes = _mask_inactive_ids(deletes, initial_lifetimes, "target_id").filter(
        col("permitted") & target_exists
    )
    lifetimes = prepare_lookup_table(
        union_all(
            [
                initial_lifetimes,
                valid_deletes.select(
                    col("target_id").alias("id"), _request_order_key().alias("died")
                ),
                *cascaded_deletes,
            ]
        )
        .groupBy("id")
        .agg(F.min("born").alias("born"), F.min("died").alias("died"))
    )
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(target_exists, APPLIED)
        .otherwise(UNKNOWN_TARGET)
    )
    return ReplayResult(
        rows,
        _union_statuses(
            _mask_inactive_ids(deletes, lifetimes, "target_id").withColumn(
                "status", status
            )
        ),
        lifetimes,
    )


def replay_users(
    log: DataFrame, reserved_ids: DataFrame, existing: DataFrame
) -> ReplayResult:
    """Replay sign-ups. They do not depend on other tables, and users are never deleted."""
    validated = materialize(accounts.validate_sign_ups(log, existing))
    created = accounts.to_accounts(
        _assign_created_ids(validated, existing, reserved_ids)
    )
    rows = existing.unionByName(conform_to_schema(created, existing.schema))
    return ReplayResult(
        rows,
        _union_statuses(validated),
        prepare_lookup_table(_initial_lifetimes(created, "user_id")),
    )


def replay_teams(
    log: DataFrame, reserved_ids: DataFrame, users: DataFrame, existing: DataFrame
) -> ReplayResult:
    """Replay team creates, renames and deletes together, since they all affect which names are available.

    Whether a new id exists depends on which creates succeeded, and requests for that id can change later statuses.
    The loop therefore runs until the referenced ids keep mapping to the same teams, which usually happens immediately.
    """
    new_teams = materialize(creates.prevalidate_new_teams(log, users))
    deletes = delete_requests(_filter_by_routes(log, "delete_team"), users)
    referenced_ids = (
        _filter_by_routes(log, "update_team", "delete_team")
        .select("team_id")
        .distinct()
    )

    id_assignments = new_teams.limit(0).select(
        lit(MISSING_ID_SENTINEL).alias("team_id"), *REQUEST_ORDER
    )
    while True:
        teams = _replay_deletes(deletes, existing, id_assignments)
        requests = _mask_inactive_ids(
            _filter_by_routes(log, "update_team"), teams.lifetimes, "team_id"
        )
        updates = materialize(
            patches.validate_updates(requests, users, teams.rows, TEAM)
        )
        name_events = [
            new_teams.filter(col("status") == CREATED).join(
                id_assignments, list(REQUEST_ORDER), "left"
            ),
            patches.select_renames(updates),
            _deletion_times(teams.lifetimes).select(
                col("id").alias("team_id"), "died.*"
            ),
        ]
        conflicts = materialize(patches.name_clashes(union_all(name_events), existing))
        validated_creates = patches.reject_name_conflicts(new_teams, conflicts)
        created = _assign_created_ids(validated_creates, existing, reserved_ids)
        next_assignments = materialize(
            created.join(referenced_ids, "team_id", "left_semi").select(
                *id_assignments.columns
            )
        )
        if have_same_rows(id_assignments, next_assignments):
            break
        id_assignments = next_assignments

    teams = _replay_deletes(deletes, existing, created)
    updates = patches.reject_name_conflicts(updates, conflicts)
    rows = materialize(patches.apply_patches(teams.rows, updates, TEAM))
    return ReplayResult(
        rows,
        _union_statuses(validated_creates, updates, teams.verdicts),
        teams.lifetimes,
    )


def replay_players(
    log: DataFrame,
    reserved_ids: DataFrame,
    users: DataFrame,
    existing: DataFrame,
    teams: ReplayResult,
) -> ReplayResult:
    """Replay player creates, updates and deletes. A player can only join a team that exists at request time."""
    requests = _mask_inactive_ids(
        _filter_by_routes(log, "create_player", "update_player"),
        teams.lifetimes,
        "team_id",
    )
    new_players = materialize(creates.validate_new_players(requests, users, teams.rows))
    created = _assign_created_ids(new_players, existing, reserved_ids)
    players = _replay_deletes(
        delete_requests(_filter_by_routes(log, "delete_player"), users),
        existing,
        created,
    )
    requests = _mask_inactive_ids(requests, players.lifetimes, "player_id")
    updates = materialize(
        patches.validate_player_updates(requests, users, players.rows, teams.rows)
    )
    rows = materialize(patches.apply_patches(players.rows, updates, PLAYER))
    return ReplayResult(
        rows, _union_statuses(new_players, updates, players.verdicts), players.lifetimes
    )


def replay_matches(
    log: DataFrame,
    reserved_ids: DataFrame,
    users: DataFrame,
    existing: DataFrame,
    teams: ReplayResult,
    seasons: DataFrame,
) -> ReplayResult:
    """Replay match creates, updates and deletes. Both teams must exist, and deleting either cascades to the match."""
    requests = _mask_inactive_ids(
        _filter_by_routes(log, "create_match"),
        teams.lifetimes,
        "team_id",
        "away_team_id",
    )
    new_matches = materialize(
        creates.validate_new_matches(requests, users, teams.rows, seasons)
    )
    created = _assign_created_ids(new_matches, existing, reserved_ids)
    cascaded_deletes = (
        union_all(
            df.select("match_id", "home_team_id", "away_team_id")
            for df in (existing, created)
        )
        .select("match_id", explode(array("home_team_id", "away_team_id")).alias("id"))
        .join(_deletion_times(teams.lifetimes), "id")
        .select(col("match_id").alias("id"), "died")
    )
    matches = _replay_deletes(
        delete_requests(_filter_by_routes(log, "delete_match"), users),
        existing,
        created,
        [cascaded_deletes],
    )
    requests = _mask_inactive_ids(
        _filter_by_routes(log, "update_match"), matches.lifetimes, "match_id"
    )
    updates = materialize(
        patches.validate_updates(requests, users, matches.rows, MATCH)
    )
    rows = materialize(patches.apply_patches(matches.rows, updates, MATCH))
    return ReplayResult(
        rows, _union_statuses(new_matches, updates, matches.verdicts), matches.lifetimes
    )


def replay_follows(
    log: DataFrame,
    existing: DataFrame,
    users: ReplayResult,
    teams: ReplayResult,
    players: ReplayResult,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replay follows and unfollows. Return the follow table before cascading deletes, and the request statuses."""
    masked_log = _mask_inactive_ids(
        log.filter(col("route").contains("follow_")), users.lifetimes, "user_id"
    )
    masked_log = _mask_inactive_ids(
        _mask_inactive_ids(masked_log, teams.lifetimes, "team_id"),
        players.lifetimes,
        "player_id",
    )
    initial_follows = materialize(follows.deduplicate_follows(existing))
    requests = materialize(
        follows.follow_requests(masked_log, users.rows, teams.rows, players.rows)
    )
    validated = materialize(follows.validate_follows(requests, initial_follows))
    return {
        "user_follows": follows.to_follow_table(
            follows.apply_follow_changes(initial_follows, validated)
        )
    }, _union_statuses(validated)


def replay_picks(
    log: DataFrame,
    existing: DataFrame,
    seasons: DataFrame,
    users: ReplayResult,
    teams: ReplayResult,
    models: tuple[MatchModel, SeasonModel],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replay picks. Return the prediction and season tables before cascading deletes, and the request statuses."""
    requests = _mask_inactive_ids(
        _filter_by_routes(log, *PICK_ROUTES), users.lifetimes, "user_id"
    )
    requests = _mask_inactive_ids(requests, teams.lifetimes, "team_id", "away_team_id")
    columns = list(dict.fromkeys(picks.MATCH_PICK_COLUMNS + picks.SEASON_PICK_COLUMNS))
    validated = materialize(
        validate_requests(requests, PICK_ROUTES, teams.rows, users.rows, columns)
    )
    cooldown_results = materialize(judge_picks(get_valid_picks(validated), existing))
    accepted = cooldown_results.filter("accepted")
    is_match_pick = col("prediction_type") == MATCH_OUTCOME
    match_model, season_model = models
    scored = union_all(
        [
            picks.score_match_picks(match_model, accepted.filter(is_match_pick)),
            picks.score_season_picks(season_model, accepted.filter(~is_match_pick)),
        ]
    )
    new_predictions, new_seasons = picks.assign_ids_and_seasons(
        scored, existing, seasons
    )
    tables = {
        "user_predictions": existing.unionByName(
            as_table("user_predictions", new_predictions)
        ),
        "seasons": seasons.unionByName(as_table("seasons", new_seasons)),
    }
    status = when(col("accepted"), CREATED).otherwise(picks.COOLING_DOWN)
    return tables, _union_statuses(
        cooldown_results.withColumn("status", status),
        validated.filter(col("status") != OK),
    )


def request_log_replay(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all sign-ups, edits, deletes, follows and picks on the dumps in time order, and write all tables.

    The replay always starts from the dumps, and its output acts as a new dump: pass only newer requests to later jobs.
    New rows use the ids in `reserved_ids`, if that input exists, so that later requests resolve to the right rows.
    Feed items referencing rows that no longer exist are moved to `<feed>_removed` in the same commit.
    Returns the `status` of every write request.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    log = warehouse.input("api_requests")
    reserved_ids = warehouse.optional("reserved_ids")
    dumps = {name: warehouse.input(name) for name in DATABASE_TABLES}
    # Logged requests cannot grant admin rights, so admin requests are authorised against the users dump.
    existing_users = dumps["app_users"]
    seasons = dumps["seasons"]
    models, users, teams = run_concurrently(
        spark,
        lambda: load_models(model_dir, spark),
        lambda: replay_users(log, reserved_ids, existing_users),
        lambda: replay_teams(log, reserved_ids, existing_users, dumps["teams"]),
    )
    players, matches, (pick_tables, pick_statuses) = run_concurrently(
        spark,
        lambda: replay_players(
            log, reserved_ids, existing_users, dumps["players"], teams
        ),
        lambda: replay_matches(
            log, reserved_ids, existing_users, dumps["league_matches"], teams, seasons
        ),
        lambda: replay_picks(
            log, dumps["user_predictions"], seasons, users, teams, models
        ),
    )
    follow_tables, follow_statuses = replay_follows(
        log, dumps["user_follows"], users, teams, players
    )

    deletable = {"teams": teams, "players": players, "league_matches": matches}
    replayed = {"app_users": users, **deletable}
    tables = {
        **dumps,
        **pick_tables,
        **follow_tables,
        **{name: result.rows for name, result in replayed.items()},
    }
    deleted = {
        name: _deletion_times(result.lifetimes) for name, result in deletable.items()
    }
    tables.update(tables_after(tables, cascade(tables, deleted)))
    tables["leaderboard"] = leaderboard(tables["app_users"], tables["user_predictions"])
    tables["replay_verdicts"] = _union_statuses(
        pick_statuses,
        follow_statuses,
        *[result.verdicts for result in replayed.values()],
    )
    feed_changes = feed_upkeep.relink_after_rebuild(warehouse, tables)
    warehouse.commit(
        replace={**by_season(warehouse, tables, arrange=False), **feed_changes.replace},
        append=feed_changes.append,
    )
    return warehouse["replay_verdicts"]
