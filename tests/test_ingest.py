"""Tests for match page parsing, merges and the full load against page-by-page reference implementations."""

from collections import Counter
from itertools import product

import pytest

from tests.support.match_pages import current_match_pages, parse_match_details
from tests.support.tables import index_by, read_tables, rows, run_sql
from touchline.plans.ingest.table_pages import fixtures_page_load, page_table_cells
from touchline.sources.warehouse import Warehouse


def collect_reject_reasons(df):
    return {row["reject_reason"] for row in rows(df)}


def test_invalid_pages_and_rows_are_quarantined_with_reject_reason(
    spark, odd_dir, output_dir
):
    fixtures_page_load(spark, odd_dir, output_dir)
    page_ids_with_cells = {
        row["page_id"] for row in rows(page_table_cells(spark, odd_dir, output_dir))
    }
    warehouse = Warehouse(spark, output_dir)
    assert collect_reject_reasons(warehouse["parsed_fixtures_rejects"]) >= {
        "bad_score",
        "bad_date",
        "bad_xg",
        "no_team",
    }
    pages_without_table = index_by("page_id", warehouse["pages_without_table"])
    assert pages_without_table and not page_ids_with_cells & pages_without_table.keys()


def load_row_by_row(data_dir):
    """Return the expected per-season counts for a full load, using external IDs in place of generated IDs."""
    tables = read_tables(data_dir)
    seasons = {
        row["season_id"]: row["season_year"]
        for row in tables["seasons"]
        if row["standings_url"] is not None
    }
    fetch_times = {page["page_id"]: page["fetched_at"] for page in tables["site_pages"]}

    def load_parsed_rows(page_type):
        configured_rows = [
            row
            for row in run_sql(f"{page_type}_page_load", data_dir)
            if row["season_id"] in seasons
        ]
        return sorted(
            configured_rows,
            key=lambda row: (
                fetch_times[row["page_id"]],
                row["page_id"],
                row["row_no"],
            ),
        )

    team_names = {
        row["team_ext_id"]: row["team_name"] for row in load_parsed_rows("standings")
    }
    team_ids_by_name = {
        name: ext_id for ext_id, name in sorted(team_names.items(), reverse=True)
    }
    standings_rows, squad_rows = (
        [
            row
            for row in load_parsed_rows(page_type)
            if row["team_ext_id"] in team_ids_by_name.values()
        ]
        for page_type in ("standings", "squad")
    )
    squads = {
        (row["season_id"], row["player_ext_id"]): row["team_ext_id"]
        for row in squad_rows
    }
    matches = {}
    for row in load_parsed_rows("fixtures"):
        if {row["home_team"], row["away_team"]} <= team_ids_by_name.keys():
            match_team_ids = {
                f"{side}_team_id": team_ids_by_name[row[f"{side}_team"]]
                for side in ("home", "away")
            }
            matches.setdefault(
                row["match_ext_id"],
                {
                    **row,
                    **match_team_ids,
                    "ext_id": row["match_ext_id"],
                    "match_id": len(matches),
                },
            )
    loaded_tables = {
        "teams": [
            {"team_id": ext_id, "team_name": name}
            for name, ext_id in team_ids_by_name.items()
        ],
        "players": [
            {"player_id": int(ext_id, 16), "ext_id": ext_id} for _, ext_id in squads
        ],
        "league_matches": list(matches.values()),
    }
    pages = [
        page
        for page in current_match_pages(tables["site_pages"])
        if page["season_id"] in seasons
    ]
    lineups, goals = parse_match_details(
        pages,
        loaded_tables,
        lambda player, match: squads.get((match["season_id"], player["ext_id"])),
    )
    season_ids_by_match = [match["season_id"] for match in matches.values()]
    counts = {
        "n_teams": Counter(
            season_id
            for season_id, _ in {
                (row["season_id"], row["team_ext_id"]) for row in standings_rows
            }
        ),
        "n_players": Counter(season_id for season_id, _ in squads),
        "n_matches": Counter(season_ids_by_match),
        "n_lineups": Counter(season_ids_by_match[row["match_id"]] for row in lineups),
        "n_goals": Counter(season_ids_by_match[row["match_id"]] for row in goals),
    }
    assert all(counts.values())
    return [
        {
            "season_id": season_id,
            "season_year": year,
            **{name: counts[name][season_id] for name in counts},
        }
        for season_id, year in seasons.items()
    ]
