"""Incremental load: merge fetched pages into the stored football tables in one restartable run.

Each stage reads the previous stage's output, so a new team's players and matches are loaded in the same run.
Stages only insert and update rows, so the tables stay consistent if the run is interrupted. Standings, matches and
line-ups are partitioned by season, and only changed partitions are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from touchline.operators.joins import count_rows_by_key, union_all
from touchline.operators.merge import INSERTED
from touchline.plans.by_season import by_season
from touchline.plans.ingest import match_pages, merges
from touchline.plans.ingest.identities import ids_by
from touchline.plans.ingest.pages import FIXTURES, MATCH, SQUAD, STANDINGS
from touchline.plans.ingest.quarantine import accepted
from touchline.plans.ingest.season import (
    pages_fingerprint,
    parse_pages,
    season_squads,
    uniform_rejects,
)
from touchline.plans.ingest.table_pages import PARSERS
from touchline.plans.repeats import get_latest_lineups
from touchline.plans.stages import StageTracker
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse


def _parse_pages(warehouse: Warehouse) -> dict[str, Tables]:
    parsed = parse_pages(warehouse.input("site_pages"), warehouse.input("seasons"))
    return {"replace": {f"top_up/{kind}": df for kind, df in parsed.items()}}


def _merge_teams(warehouse: Warehouse) -> dict[str, Tables]:
    source_teams = merges.sighted_teams(
        accepted(warehouse[f"top_up/{STANDINGS}"]), warehouse["teams"]
    )
    rejects = uniform_rejects(
        teams=source_teams, **{kind: warehouse[f"top_up/{kind}"] for kind in PARSERS}
    )
    teams = merges.merge(warehouse, "teams", accepted(source_teams))
    return {"replace": {"teams": teams.table, "top_up/team_rejects": rejects}}


def _merge_squads_and_results(warehouse: Warehouse) -> dict[str, Tables]:
    teams = warehouse["teams"]
    seasons = warehouse["seasons"]
    standings = materialize(
        merges.resolve_standings(
            accepted(warehouse[f"top_up/{STANDINGS}"]), teams, seasons
        )
    )
    squads = materialize(
        merges.resolve_squads(accepted(warehouse[f"top_up/{SQUAD}"]), teams)
    )
    fixtures = materialize(
        merges.resolve_fixtures(
            accepted(warehouse[f"top_up/{FIXTURES}"]), teams, seasons
        )
    )
    matches = merges.merge(
        warehouse, "league_matches", merges.sighted_matches(fixtures)
    )
    tables = {
        "team_seasons": merges.merge(
            warehouse, "team_seasons", merges.last_standings(standings)
        ).table,
        "players": merges.merge(
            warehouse, "players", merges.sighted_players(squads)
        ).table,
        "league_matches": matches.table,
        "top_up/new_matches": matches.actions.filter(
            col("merge_action") == INSERTED
        ).select("season_id", "ext_id"),
        "top_up/season_squads": season_squads(squads),
        "top_up/row_rejects": uniform_rejects(
            team_seasons=standings, players=squads, league_matches=fixtures
        ),
    }
    return {"replace": by_season(warehouse, tables)}


def _merge_match_details(warehouse: Warehouse) -> dict[str, Tables]:
    details = match_pages.match_digests(
        warehouse[f"top_up/{MATCH}"], warehouse["league_matches"], warehouse["teams"]
    )
    lineup_rows = match_pages.lineup_listings(
        details, ids_by(warehouse["players"], "ext_id")
    )
    goal_rows = match_pages.noted_goals(
        details, warehouse["players"], warehouse["top_up/season_squads"]
    )
    existing_lineups = materialize(get_latest_lineups(warehouse["match_lineups"]))
    lineups = merges.merge(
        warehouse, "match_lineups", match_pages.lineups(lineup_rows), existing_lineups
    )
    rejects = uniform_rejects(
        match=match_pages.unmatched(details),
        match_lineups=lineup_rows,
        match_events=goal_rows,
    )
    return {
        "replace": by_season(
            warehouse,
            {"match_lineups": lineups.table, "top_up/detail_rejects": rejects},
        ),
        "append": {
            "match_events": merges.new_goal_events(
                warehouse["match_events"], match_pages.goals(goal_rows)
            )
        },
    }


STAGES = {
    "parse": _parse_pages,
    "teams": _merge_teams,
    "squads_and_results": _merge_squads_and_results,
    "match_details": _merge_match_details,
}


def _compute_season_totals(tables: Tables) -> DataFrame:
    squad_sizes = count_rows_by_key(["team_id"], n_players=tables["players"])
    detail_counts = count_rows_by_key(
        ["match_id"], n_lineups=tables["match_lineups"], n_events=tables["match_events"]
    )
    total_score_expr = (
        "bigint(zeroifnull(home_score)) + zeroifnull(away_score) as total_score"
    )
    metric_dfs = [
        tables["team_seasons"]
        .join(squad_sizes, "team_id", "left")
        .selectExpr("season_id", "1 as n_teams", "points as total_points", "n_players"),
        tables["league_matches"]
        .join(detail_counts, "match_id", "left")
        .selectExpr(
            "season_id",
            "1 as n_matches",
            "0 as n_new_matches",
            total_score_expr,
            "n_lineups",
            "n_events",
        ),
        tables["top_up/new_matches"].selectExpr("season_id", "1 as n_new_matches"),
    ]
    metrics = union_all(metric_dfs)
    metric_columns = metrics.columns[1:]
    totals = metrics.groupBy("season_id").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    seasons = tables["seasons"].join(totals, "season_id", "left")
    return seasons.select(
        "season_id", *[zeroifnull(name).alias(name) for name in metric_columns]
    )


def top_up(warehouse: Warehouse) -> None:
    """Run the stages that have not yet completed for the current input."""
    tracker = StageTracker(warehouse, "season_top_up", pages_fingerprint(warehouse))
    for stage, build_changes in STAGES.items():
        if tracker.due(stage):
            tracker.finish(stage, **build_changes(warehouse))
    warehouse.commit(
        link={
            "top_up_rejects": [
                f"top_up/{level}_rejects" for level in ("team", "row", "detail")
            ]
        }
    )


def season_top_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Incrementally load the configured seasons' pages into the stored tables and return per-season totals.

    `pages_dir` may contain a newer fetch log. Existing rows keep their IDs. Rejected records go to `top_up_rejects`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir).with_input(
        "site_pages", pages_dir
    )
    top_up(warehouse)
    return _compute_season_totals(warehouse)
