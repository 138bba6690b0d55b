"""Tests that compare the request log jobs with a reference application that processes requests sequentially."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support.application import FIELDS, TABLE_BY_ENTITY, Application
from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    read_tables,
    rows,
    write_tables,
)
from touchline.plans.admin.creates import match_create, player_create, team_create
from touchline.plans.admin.deletes import cascade_delete
from touchline.plans.admin.patches import match_patch, player_patch, team_patch
from touchline.plans.fans.accounts import user_registration, user_seed_load
from touchline.plans.fans.follows import follow_requests_apply
from touchline.sources.schemas import DATABASE_TABLES
from touchline.sources.warehouse import Warehouse


def collect_statuses(df):
    return {
        key: row["status"]
        for key, row in index_by(
            "request_id", df.select("request_id", "status")
        ).items()
    }


def filter_rejected(statuses):
    return {
        key: status
        for key, status in statuses.items()
        if status not in ("created", "applied")
    }


def assert_table_matches(df, application, table_name):
    assert_same_rows(
        df, [select_fields(row, df.columns) for row in application.rows(table_name)]
    )


@pytest.mark.parametrize(
    ("job", "route", "table"),
    [
        (team_create, "create_team", "teams"),
        (player_create, "create_player", "players"),
        (match_create, "create_match", "league_matches"),
        (user_registration, "register", "app_users"),
    ],
)
def test_create_is_idempotent_and_matches_sequential_replay(
    spark, odd, odd_dir, output_dir, job, route, table
):
    application = Application(odd)
    expected_statuses = application.serve(route)
    assert len(set(expected_statuses.values())) >= 4
    for _ in range(2):
        assert collect_statuses(job(spark, odd_dir, output_dir)) == expected_statuses
    output = Warehouse(spark, output_dir)
    assert_table_matches(output[table], application, table)
    assert collect_statuses(output[f"{job.__name__}_refused"]) == filter_rejected(
        expected_statuses
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("job", "entity"),
    [(team_patch, "team"), (player_patch, "player"), (match_patch, "match")],
)
def test_patch_matches_sequential_replay(
    spark, request, output_dir, folder, job, entity
):
    data_dir = request.getfixturevalue(folder)
    key = f"{entity}_id"
    application = Application(read_tables(data_dir))
    expected_statuses = application.serve(f"update_{entity}")
    target_ids = {
        row["request_id"]: row[key] for row in application.tables["api_requests"]
    }
    applied_counts = Counter(
        target_ids[request_id]
        for request_id, status in expected_statuses.items()
        if status == "applied"
    )
    expected = [
        {
            **select_fields(row, [key, *FIELDS[entity]]),
            "n_applied": applied_counts[row[key]],
        }
        for row in application.rows(TABLE_BY_ENTITY[entity])
    ]

    assert_same_rows(job(spark, data_dir, output_dir), expected)
    output = Warehouse(spark, output_dir)
    assert_table_matches(
        output[TABLE_BY_ENTITY[entity]], application, TABLE_BY_ENTITY[entity]
    )
    assert collect_statuses(output[f"{entity}_patch_refused"]) == filter_rejected(
        expected_statuses
    )


def test_incremental_run_applies_only_new_requests(
    spark, odd, odd_dir, tmp_path, output_dir
):
    cutoff = sorted(row["received_at"] for row in odd["api_requests"])[800]
    early_requests = [row for row in odd["api_requests"] if row["received_at"] < cutoff]
    team_patch(
        spark,
        write_tables(tmp_path / "early", {**odd, "api_requests": early_requests}),
        output_dir,
    )
    assert_same_rows(team_patch(spark, odd_dir, output_dir), team_patch(spark, odd_dir))


def test_sample_registrations_create_accounts_and_unranked_leaderboard_rows(
    spark, sample_dir, output_dir
):
    expected_statuses = Application(read_tables(sample_dir)).serve("register")
    assert (
        collect_statuses(user_registration(spark, sample_dir, output_dir))
        == expected_statuses
    )
    entries = rows(Warehouse(spark, output_dir)["leaderboard"])
    assert len(entries) == list(expected_statuses.values()).count("created")
    for entry in entries:
        assert (
            entry["total_points"],
            entry["accuracy_percentage"],
            entry["rank_sequential"],
        ) == (0, 0, None)


def test_user_seed_load_is_idempotent(spark, odd_dir, output_dir):
    first_run, second_run = (
        rows(user_seed_load(spark, odd_dir, output_dir)) for _ in range(2)
    )
    assert any(row["inserted"] for row in first_run) and not any(
        row["inserted"] for row in second_run
    )
    assert len(index_by("user_id", second_run)) == len(first_run)


def test_cascade_delete_matches_sequential_replay(spark, odd, odd_dir, output_dir):
    application = Application(odd)
    expected_statuses = application.serve("delete")
    first_run = rows(cascade_delete(spark, odd_dir, output_dir))
    assert_same_rows(cascade_delete(spark, odd_dir, output_dir), first_run)
    output = Warehouse(spark, output_dir)
    for name in DATABASE_TABLES:
        assert_table_matches(output[name], application, name)
    assert (
        collect_statuses(output["cascade_delete_refused"]).items()
        <= filter_rejected(expected_statuses).items()
    )


@pytest.mark.parametrize(
    ("match_id", "changed"), [(1, {"league_matches", "match_events"}), (3, set())]
)
def test_cascade_delete_rewrites_only_affected_tables(
    spark, tmp_path, output_dir, match_id, changed
):
    request = {
        "request_id": 1,
        "received_at": datetime(2025, 1, 1),
        "route": "delete_match",
        "user_id": 1,
    }
    tables = {
        "app_users": [{"user_id": 1, "is_admin": True, "is_active": True}],
        "league_matches": [{"match_id": 1}, {"match_id": 2}],
        "match_events": [{"match_id": 1, "event_id": 1}],
        "match_lineups": [{"lineup_id": 1, "match_id": 2}],
        "api_requests": [{**request, "match_id": match_id}],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    assert cascade_delete(spark, data_dir, output_dir).count() == len(changed)
    before = Warehouse(spark, data_dir)
    after = Warehouse(spark, output_dir)
    assert {
        name for name in DATABASE_TABLES if after.paths(name) != before.paths(name)
    } == changed


def test_rejected_follow_requests_record_rejection_reason(
    spark, odd, odd_dir, output_dir
):
    rejected = filter_rejected(Application(odd).serve("follow", "unfollow"))
    assert set(rejected.values()) == {
        "no_user",
        "unknown_target",
        "already_following",
        "not_following",
    }
    follows = rows(follow_requests_apply(spark, odd_dir, output_dir))
    assert_same_rows(follow_requests_apply(spark, odd_dir, output_dir), follows)
    assert (
        collect_statuses(Warehouse(spark, output_dir)["follow_requests_refused"])
        == rejected
    )
