"""Tests for the CLI and for report parameters, query plans and results not covered by the SQL parity tests."""

import pytest

from tests.support.tables import assert_same_rows, index_by, rows, run_sql, write_tables
from touchline import cli
from touchline.plans.fans.accounts import users_page
from touchline.plans.fans.feed import activity_feed
from touchline.plans.game.cooldown import pick_eligibility
from touchline.plans.game.leaderboard import leaderboard_top, prediction_history
from touchline.plans.league.directory import players_page, teams_page
from touchline.plans.league.matches import matches_page, team_recent_matches
from touchline.plans.quality.constraints import key_report, null_report
from touchline.sources.schemas import DATABASE_TABLES
from touchline.sources.warehouse import Warehouse


def test_pagination_with_offset(spark, odd_dir):
    leaderboard = [
        row for row in run_sql("leaderboard_top", odd_dir) if 3 < row["board_rank"] <= 5
    ]
    assert_same_rows(leaderboard_top(spark, odd_dir, skip=3, limit=2), leaderboard)
    history = [
        row
        for row in run_sql("prediction_history", odd_dir)
        if 2 < row["history_no"] <= 5
    ]
    assert_same_rows(prediction_history(spark, odd_dir, skip=2, limit=3), history)
    assert list(index_by("team_id", teams_page(spark, odd_dir, skip=7))) == [8, 9]
    assert list(index_by("user_id", users_page(spark, odd_dir, skip=1, limit=2))) == [
        2,
        3,
    ]


def test_pagination_with_team_filter(spark, odd, odd_dir):
    player_ids = sorted(
        row["player_id"] for row in odd["players"] if row["team_id"] == 1
    )
    assert (
        list(index_by("player_id", players_page(spark, odd_dir, team_id=1)))
        == player_ids
    )
    assert rows(players_page(spark, odd_dir, team_id=0)) == []
    cards = sorted(run_sql("match_cards", odd_dir), key=lambda card: card["list_no"])
    match_ids = [
        card["match_id"]
        for card in cards
        if 2 in (card["home_team"]["team_id"], card["away_team"]["team_id"])
    ]
    assert (
        list(index_by("match_id", matches_page(spark, odd_dir, limit=5, team_id=2)))
        == match_ids[:5]
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (leaderboard_top, {"skip": -1}),
        (leaderboard_top, {"limit": 101}),
        (team_recent_matches, {"limit": 51}),
    ],
)
def test_page_bounds_are_enforced(spark, odd_dir, job, options):
    with pytest.raises(ValueError):
        job(spark, odd_dir, **options)


def test_all_users_are_eligible_after_cooldown_expires(spark, odd_dir):
    assert not all(row["can_submit"] for row in rows(pick_eligibility(spark, odd_dir)))
    assert all(
        row["can_submit"]
        for row in rows(pick_eligibility(spark, odd_dir, now="2030-01-01"))
    )


def test_written_feed_items_are_unread_and_have_unique_ids(spark, odd_dir, output_dir):
    count = activity_feed(spark, odd_dir, output_dir).count()
    items = index_by("activity_id", Warehouse(spark, output_dir)["activity_feed"])
    assert len(items) == count and {item["is_read"] for item in items.values()} == {
        False
    }


def test_key_report_detects_duplicate_row(spark, odd, tmp_path):
    data_dir = write_tables(tmp_path, {**odd, "teams": odd["teams"] + odd["teams"][:1]})
    duplicate_counts = {
        (row["table_name"], row["key_columns"]): row["n_surplus_rows"]
        for row in rows(key_report(spark, data_dir))
    }
    assert {key: count for key, count in duplicate_counts.items() if count} == {
        ("teams", "team_id"): 1,
        ("teams", "team_name"): 1,
    }
    assert ("match_events", "match_id, event_id") in duplicate_counts


def test_null_report_counts_every_column(spark, odd, odd_dir):
    report = {
        (row["table_name"], row["column_name"]): row
        for row in rows(null_report(spark, odd_dir))
    }
    assert {key: (row["n_rows"], row["n_null"]) for key, row in report.items()} == {
        (table, column): (
            len(odd[table]),
            sum(row[column] is None for row in odd[table]),
        )
        for table in DATABASE_TABLES
        for column in odd[table][0]
    }
    policies = [
        report["app_users", column]["null_policy"]
        for column in ("email", "is_admin", "full_name")
    ]
    assert policies == ["required", "defaulted", "optional"]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("prediction_history", "row_number(), 50, Partial"),
        ("team_recent_matches", "row_number(), 10, Partial"),
        ("top_scorers", "Join"),
        ("leaderboard_top", "TakeOrderedAndProject"),
        ("entity_lookup", "PushedFilters: [In(route"),
        ("page_links", "EqualTo(http_status,200)"),
        ("match_features", "IsNotNull(home_score)"),
    ],
)
def test_query_plans_prune_rows_early_and_avoid_python_udfs(
    spark, odd_dir, capsys, name, wanted
):
    cli.jobs()[name](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert wanted in plan
    assert not [
        operator
        for operator in ("Python", "CartesianProduct", "NestedLoop", "payload")
        if operator in plan
    ]


def test_cli_chains_jobs_through_output_dir(
    spark, odd_dir, tmp_path, output_dir, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "event_dedupe",
            "--data-dir",
            odd_dir,
            "--output-dir",
            output_dir,
            "--show",
            "1",
        ]
    )
    assert "n_copies" in capsys.readouterr().out
    cli.main(
        [
            "duplicate_report",
            "--data-dir",
            output_dir,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert (
        index_by("table_name", spark.read.parquet(str(tmp_path / "report")))[
            "match_events"
        ]["n_surplus_rows"]
        == 0
    )


def test_cli_exposes_config_fields_as_options():
    options = cli.build_parser().parse_args(
        [
            "train_match_model",
            "--training-file",
            "a",
            "--model-dir",
            "b",
            "--depth",
            "3",
        ]
    )
    assert (options.trees, options.depth, options.learning_rate) == (200, 3, 0.1)
