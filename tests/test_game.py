"""Tests for the daily games, pick settlement, approximate aggregations and full request log replay."""

import random
from collections import Counter

import pytest

from tests.support.application import Application
from tests.support.odd_tables import MATCHES, PLAYERS, TEAMS, USERS
from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    rows,
    run_sql,
    write_tables,
)
from touchline.functions.football import PROBABILITIES
from touchline.models.match import MatchModel
from touchline.models.versions import ModelFolder
from touchline.plans.admin.replay import request_log_replay
from touchline.plans.fans.audience import approx_team_audience
from touchline.plans.fans.follows import deduplicate_follows
from touchline.plans.game import leaderboard, seasons
from touchline.plans.game.picks import (
    match_pick_game,
    score_match_picks,
    season_pick_game,
)
from touchline.plans.league.standings import season_table_seed
from touchline.plans.quality.consistency import event_dedupe
from touchline.plans.training.features import match_request_features
from touchline.sources.schemas import DATABASE_TABLES, TABLES
from touchline.sources.warehouse import Warehouse


def accepted_ids(data_dir, prediction_type):
    return {
        row["request_id"]
        for row in run_sql("pick_cooldown", data_dir)
        if row["accepted"] and row["prediction_type"] == prediction_type
    }


def test_match_game_scores_stores_and_ranks_each_pick_once(
    spark, odd, odd_dir, small_models, output_dir
):
    picks, rerun_picks = (
        index_by(
            "request_id", match_pick_game(spark, odd_dir, small_models, output_dir)
        )
        for _ in range(2)
    )
    assert picks == rerun_picks and picks.keys() == accepted_ids(
        odd_dir, "match_outcome"
    )
    assert {pick["overridden"] for pick in picks.values()} == {True, False}
    model_scores = index_by(
        "request_id",
        ModelFolder(spark, MatchModel, small_models)
        .model()
        .score(match_request_features(spark, odd_dir)),
    )
    for key, pick in picks.items():
        points_diff = model_scores[key]["points_diff"]
        columns = [*PROBABILITIES, "model_outcome"]
        overrides = (
            (0.85, 0.10, 0.05, "H") if points_diff > 0 else (0.05, 0.10, 0.85, "A")
        )
        assert select_fields(pick, columns) == (
            dict(zip(columns, overrides))
            if abs(points_diff) > 10
            else select_fields(model_scores[key], columns)
        )
        assert (
            pick["points_earned"]
            == pick["is_correct"]
            == (pick["predicted_outcome"] == pick["model_outcome"])
        )

    warehouse = Warehouse(spark, output_dir)
    predictions = index_by("prediction_id", warehouse["user_predictions"])
    seasons_by_id = index_by("season_id", warehouse["seasons"])
    new_predictions = [
        predictions[key]
        for key in predictions.keys()
        - index_by("prediction_id", odd["user_predictions"]).keys()
    ]
    assert Counter(
        seasons_by_id[row["season_id"]]["season_year"] for row in new_predictions
    ) == Counter(pick["season_year"] for pick in picks.values())
    assert len(seasons_by_id) == len(odd["seasons"]) + 1
    assert_same_rows(
        warehouse["leaderboard"], leaderboard.leaderboard_rebuild(spark, output_dir)
    )
    assert {row["status"] for row in rows(warehouse["pick_match_refused"])} == {
        "no_user",
        "invalid",
        "unknown_team",
        "cooling_down",
    }


def test_season_game_rewards_picks_close_to_model_predictions(
    spark, odd, odd_dir, tmp_path, small_models, output_dir
):
    baseline_picks = index_by(
        "request_id", season_pick_game(spark, odd_dir, model_dir=small_models)
    )
    assert baseline_picks.keys() == accepted_ids(odd_dir, "season_performance")
    model_based_picks = {
        key: {
            "predicted_points": round(pick["model_points"]),
            "predicted_position": round(pick["model_position"]),
        }
        for key, pick in baseline_picks.items()
        if key % 2 and 10 <= pick["model_points"] < 2**31 - 1
    }
    requests = [
        {**row, **model_based_picks.get(row["request_id"], {})}
        for row in odd["api_requests"]
    ]
    data_dir = write_tables(tmp_path / "informed", {**odd, "api_requests": requests})
    picks = index_by(
        "request_id", season_pick_game(spark, data_dir, small_models, output_dir)
    )
    assert model_based_picks and all(
        picks[key]["is_correct"] for key in model_based_picks
    )
    for pick in picks.values():
        points_close = (
            abs(pick["predicted_points"] - pick["model_points"])
            <= 0.05 * pick["model_points"]
            > 0
        )
        assert pick["points_earned"] == (
            points_close
            and abs(pick["predicted_position"] - pick["model_position"]) <= 1
        )
    inserted_df = Warehouse(spark, output_dir)["user_predictions"].filter(
        f"prediction_id > {len(odd['user_predictions'])}"
    )
    assert_same_rows(
        inserted_df.select("predicted_value"),
        [{"predicted_value": pick["predicted_points"]} for pick in picks.values()],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (seasons.season_picks_settle, "user_predictions"),
        (seasons.season_get_or_create, "seasons"),
        (season_table_seed, "team_seasons"),
        (event_dedupe, "match_events"),
    ],
)
def test_job_is_idempotent(spark, odd, odd_dir, output_dir, job, table):
    job(spark, odd_dir, output_dir)
    first_run = rows(Warehouse(spark, output_dir)[table])
    with pytest.raises(AssertionError):
        assert_same_rows(first_run, odd.get(table, []))
    job(spark, odd_dir, output_dir)
    assert_same_rows(Warehouse(spark, output_dir)[table], first_run)


def test_leaderboard_merge_preserves_stored_ranks(
    spark, odd, odd_dir, tmp_path, output_dir
):
    initial_tables = {
        "app_users": [user for user in odd["app_users"] if user["user_id"] != 2],
        "user_predictions": odd["user_predictions"][:60],
    }
    initial_leaderboard = index_by(
        "user_id",
        leaderboard.leaderboard_rebuild(
            spark, write_tables(tmp_path / "earlier", initial_tables), output_dir
        ),
    )
    first_run, second_run = (
        index_by("user_id", leaderboard.leaderboard_merge(spark, odd_dir, output_dir))
        for _ in range(2)
    )
    for expected in run_sql("stream_leaderboard", odd_dir):
        assert select_fields(
            first_run[expected["user_id"]], leaderboard.TOTALS
        ) == select_fields(expected, leaderboard.TOTALS)
    assert {key: row["stored_rank"] for key, row in first_run.items()} == {
        2: None,
        **{key: row["rank_shared"] for key, row in initial_leaderboard.items()},
    }
    assert first_run[2]["merge_action"] == "inserted" and first_run[2]["shown_rank"]
    assert second_run == {**first_run, 2: {**first_run[2], "merge_action": "updated"}}


def test_approx_percentile_cutoffs_are_within_rank_tolerance(
    spark, sample_dir, tmp_path
):
    totals = sorted(
        row["total_points"] for row in run_sql("stream_leaderboard", sample_dir)
    )
    cutoffs = index_by(
        "percentile", leaderboard.approx_leaderboard_cutoffs(spark, sample_dir)
    )
    assert sorted(cutoffs) == [50, 75, 90, 99]
    for percentile, row in cutoffs.items():
        ranks = [
            rank
            for rank, total in enumerate(totals, 1)
            if total == row["cutoff_points"]
        ]
        assert row["n_fans"] == len(totals)
        assert (
            min(abs(rank - percentile / 100 * len(totals)) for rank in ranks)
            <= 0.001 * len(totals) + 1
        )
    assert leaderboard.approx_leaderboard_cutoffs(
        spark, write_tables(tmp_path, {})
    ).isEmpty()


def test_audience_estimates_are_within_tolerance_at_high_cardinality(
    spark, odd, tmp_path
):
    extra_follows = [{"user_id": 100 + i, "team_id": 1} for i in range(200_000)]
    data_dir = write_tables(
        tmp_path, {**odd, "user_follows": odd["user_follows"] + extra_follows}
    )
    exact_counts = {
        (row["team_id"], row["channel"]): row["fans"]
        for row in run_sql("exact_team_audience", data_dir)
    }
    estimates = {
        (row["team_id"], row["channel"]): row["approx_fans"]
        for row in rows(approx_team_audience(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)
    duplicated_dir = write_tables(
        tmp_path / "repeated",
        {**odd, "user_follows": (odd["user_follows"] + extra_follows)[::-1] * 2},
    )
    assert_same_rows(
        approx_team_audience(spark, duplicated_dir),
        approx_team_audience(spark, data_dir),
    )


def test_replay_matches_sequential_request_processing(
    spark, odd, tmp_path, small_models, output_dir
):
    # Reserve IDs for two thirds of the requests. Many of these IDs already exist or are reserved more than once.
    rng = random.Random(1)
    max_ids = {
        "user_id": USERS,
        "team_id": TEAMS,
        "player_id": PLAYERS,
        "match_id": MATCHES,
    }
    reserved_ids = [
        {
            "request_id": request_id,
            **{key: max_id + rng.randint(-1, 9) for key, max_id in max_ids.items()},
        }
        for request_id in sorted({row["request_id"] for row in odd["api_requests"]})
        if request_id % 3
    ]
    # A stored row with both a team and a player represents two follows that can be removed independently.
    split_follows = [
        {**row, column: None}
        for row in odd["user_follows"]
        for column in ("team_id", "player_id")
    ]
    application = Application({**odd, "user_follows": split_follows}, reserved_ids)
    expected_statuses = application.serve(
        "register", "create", "update", "delete", "follow", "unfollow", "pick"
    )
    data_dir = write_tables(tmp_path / "input", {**odd, "reserved_ids": reserved_ids})
    statuses_df = request_log_replay(spark, data_dir, small_models, output_dir)
    assert {
        key: row["status"] for key, row in index_by("request_id", statuses_df).items()
    } == expected_statuses

    warehouse = Warehouse(spark, output_dir)
    for name in DATABASE_TABLES.keys() - {"seasons", "user_follows"}:
        # The reference application has no models, so it does not score picks or assign them to a season.
        actual_df = warehouse[name].drop(
            *["season_id", "predicted_value", "is_correct", "points_earned"]
            * (name == "user_predictions")
        )
        assert_same_rows(
            actual_df,
            [select_fields(row, actual_df.columns) for row in application.rows(name)],
        )
    expected_follows_df = spark.createDataFrame(
        application.rows("user_follows"), TABLES["user_follows"].schema
    )
    assert_same_rows(
        deduplicate_follows(warehouse["user_follows"]),
        deduplicate_follows(expected_follows_df),
    )


def test_overridden_picks_skip_model_scoring(spark, small_models, monkeypatch):
    model_request_ids = []
    original_score = MatchModel.score

    def spy_score(model, df):
        model_request_ids.extend(row["request_id"] for row in rows(df))
        return original_score(model, df)

    def build_stats_expr(points):
        return f"struct({points} as points, 5 wins, 5 draws, 5 losses, 20 gf, 20 ga, 0 gd, 1d xg)"

    monkeypatch.setattr(MatchModel, "score", spy_score)
    picks_df = spark.createDataFrame(
        [(1, 41), (2, 40), (3, 20), (4, 19), (5, None)], "request_id long, points int"
    )
    picks_df = picks_df.selectExpr(
        "request_id",
        "1L as user_id",
        "'match_outcome' as prediction_type",
        "timestamp_ntz'2024-01-01' as received_at",
        "1L as team_id",
        "'H' as predicted_outcome",
        f"{build_stats_expr('points')} as team_stats",
        f"{build_stats_expr(30)} as away_stats",
    )
    scored_picks = index_by(
        "request_id",
        score_match_picks(
            ModelFolder(spark, MatchModel, small_models).model(), picks_df
        ),
    )
    assert sorted(model_request_ids) == [2, 3, 5]
    assert [scored_picks[key]["overridden"] for key in range(1, 6)] == [
        True,
        False,
        False,
        True,
        None,
    ]
    assert [[scored_picks[key][name] for name in PROBABILITIES] for key in (1, 4)] == [
        [0.85, 0.1, 0.05],
        [0.05, 0.1, 0.85],
    ]
    assert all(
        sum(row[name] for name in PROBABILITIES) == pytest.approx(1)
        for row in scored_picks.values()
    )
