"""Reports on one tiny made-up site, against rows worked out by hand for its ties, nulls and boundaries."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.tables import assert_same_rows, rows, write_tables
from touchline.operators import ordering
from touchline.operators.cooldown import MAX_SEQUENTIAL_REQUESTS
from touchline.plans.fans.accounts import user_profiles
from touchline.plans.fans.feed import unread_feed
from touchline.plans.fans.follows import follow_checks
from touchline.plans.forecasts.reports import forecast_backtest
from touchline.plans.game.checks import model_request_checks
from touchline.plans.game.cooldown import pick_cooldown
from touchline.plans.league import directory, matches, scorers, standings
from touchline.plans.quality.consistency import (
    match_season_check,
    score_event_reconcile,
)
from touchline.plans.quality.constraints import value_violations
from touchline.plans.training.features import match_features, season_features

STATS = {"points": 30, "wins": 9, "draws": 3, "losses": 2, "gf": 25, "ga": 11, "gd": 14}


def day(number):
    return datetime(2024, 3, number)


def table(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_forecast(*chances, score=(None, None)):
    return dict(
        zip(
            ("p_home", "p_draw", "p_away", "score_home", "score_away"),
            [*map(Decimal, chances), *score],
        )
    )


SITE_TABLES = {
    "seasons": table(
        "season_id season_year league_id league_name start_date end_date",
        (1, "2023-24", 1, "Premier", date(2024, 3, 1), date(2024, 3, 2)),
        (2, "2024-25", 1, "Élite", date(2024, 3, 2), date(2024, 3, 3)),
        (3, "2024", None, None, date(2024, 1, 1), date(2024, 12, 31)),
    ),
    "teams": table(
        "team_id team_name city staff",
        (1, "Reds", "x" * 100, [{"full_name": "Coach"}, None]),
        (2, "Blues", "x" * 101, None),
        (3, "Greens", None, []),
    ),
    "players": table(
        "player_id full_name team_id height_cm player_position nicknames",
        (1, "Al", 1, 249, "Forward", ["b", None, "B", "b"]),
        (2, "Bo", 1, 250, "forward", None),
        (3, "Cy", 9, None, None, []),
    ),
    "team_seasons": table(
        "team_season_id team_id season_id points wins draws losses goals_for goals_against goal_diff league_position",
        (1, 1, 1, 4, 1, 1, 0, 3, 2, 1, 6),
        (2, 2, 1, None, 2, 1, 0, 8, -1, 9, 18),
        (3, 1, 2, 7, None, None, None, None, None, None, None),
        (4, 3, 8, 1, 0, 1, 0, 0, 0, 0, 1),
    ),
    "league_matches": table(
        "match_id match_date season_id home_team_id away_team_id home_score away_score home_xg forecast",
        (
            1,
            day(1),
            1,
            1,
            2,
            2,
            1,
            Decimal("1.5"),
            make_forecast("0.4", "0.4", "0.2", score=(2, 1)),
        ),
        (2, day(2), 1, 3, 1, 1, 1, None, make_forecast("0.2", "0.4", "0.4")),
        (3, day(2), 1, 3, 9, 2, 1, None, None),
        (4, day(3), 1, 1, 3, 5, None, None, make_forecast("1", "0", "1.0001")),
        (5, day(4), 2, 2, 2, 1, 0, None, None),
    ),
    "match_lineups": table(
        "lineup_id match_id player_id team_id", (1, 4, 1, 1), (2, 1, 1, 1)
    ),
    "match_events": table(
        "match_id event_id event_minute event_type player_id team_id",
        (1, 1, None, "Goal", 1, 1),
        (1, 2, None, "Goal", 1, 1),
        (1, 3, 20, "Goal", 2, 1),
        (1, 4, 30, "Goal", None, 2),
        (1, 5, 30, "Assist", 3, 2),
        (1, 6, 40, "Red Card", 3, 2),
        (1, 7, 40, "Red Card", 3, 2),
        (1, 8, 41, "Yellow Card ", 3, 2),
        (2, 1, 10, "Goal", 1, 1),
        (2, 2, 11, "Goal", 2, 1),
        (2, 3, 12, "Goal", 3, 3),
        (3, 1, 10, "goal", 3, 3),
    ),
    "app_users": table(
        "user_id username email is_active last_login",
        (1, "ann", "a@b.c", True, day(1)),
        (2, "bo", "a@b", None, None),
        (3, "cyd", "a@@b.c", True, None),
    ),
    "user_follows": table(
        "user_id team_id player_id followed_at",
        (1, 1, None, None),
        (1, None, 1, None),
        (2, None, 2, day(2)),
        (9, 1),
    ),
    "user_predictions": table(
        "prediction_id user_id prediction_type is_correct points_earned",
        (1, 2, "top_scorer", True, 1),
        (2, 2, "top_scorer", True, None),
        (3, 2, "Top_scorer", None, 0),
        (4, 1, "top_scorer", False, 1),
        (5, 9, "top_scorer", True, 50),
    ),
    "api_requests": table(
        "request_id received_at route user_id team_id",
        (1, day(5), "check_team", 1, 1),
        (2, day(5), "unfollow_team", 1, 1),
        (3, day(5), "check_team", 1, 1),
        (3, day(5), "check_team", 1, 1),
        (4, day(7), "check_team", 1, 1),
        (5, day(6), "follow_team", 1, 1),
        (6, day(6), "follow_team", 1, 9),
        (7, day(7), "check_team", 1, 9),
        (8, day(7), "check_team", 1, None),
        (9, day(7), "check_team", 2, 1),
    )
    + table(
        "request_id received_at route user_id team_id team_stats away_team_id away_stats predicted_outcome",
        (11, day(5), "predict_match", None, 1, {**STATS, "xg": 1.5}, 2, STATS),
        (12, day(5), "predict_season", None, 1, STATS),
        (13, day(5), "predict_match", None, 99999, STATS, 2, STATS),
        (14, day(5), "predict_match", None, 99999, {**STATS, "gd": None}, 2, STATS),
        (15, day(5), "predict_season", None, 1, {**STATS, "ga": -1}),
        (16, day(5), "pick_match", 2, 1, None, 2, STATS, "H"),
        (17, day(5), "pick_match", 1, 1, STATS, 1, STATS, "h"),
    ),
}

# For each job: the columns to look at, and all its rows.
EXPECTED = {
    standings.standings_from_matches: table(
        "season_id league_position team_id team_name played goals_for goal_diff points",
        (1, 1, 1, "Reds", 2, 3, 1, 4),
        (1, 2, 3, "Greens", 2, 3, 1, 4),
        (1, 3, 2, "Blues", 1, 1, -1, 0),
        (1, 4, 9, None, 1, 1, -1, 0),
        (2, 1, 2, "Blues", 2, 1, 0, 3),
    ),
    standings.standings_stored: table(
        "season_id team_id league_position played points",
        (1, 1, 6, 2, 4),
        (1, 2, 18, 3, 0),
        (2, 1, None, 0, 7),
    ),
    standings.standings_reconcile: table(
        "season_id team_id stored_played computed_played points_gap status",
        (1, 1, 2, 2, 0, "agrees"),
        (1, 2, 3, 1, 0, "differs"),
        (1, 3, None, 2, None, "computed_only"),
        (1, 9, None, 1, None, "computed_only"),
        (2, 1, 0, None, None, "stored_only"),
        (2, 2, None, 2, None, "computed_only"),
        (8, 3, 1, None, None, "stored_only"),
    ),
    standings.standing_before_match: table(
        "match_id side played goals_for points form_points",
        *[(match_id, side, 0, 0, 0, 0) for match_id in (1, 3, 5) for side in "HA"],
        (2, "H", 0, 0, 0, 0),
        (2, "A", 1, 2, 3, 3),
        (4, "H", 2, 3, 4, 4),
        (4, "A", 2, 3, 4, 4),
    ),
    scorers.top_scorers: table(
        "player_name team_name goals matches_played season_rank",
        ("Al", "Reds", 2, 3, 1),
        ("Bo", "Reds", 2, 2, 1),
        ("Cy", None, 1, 3, 3),
    ),
    scorers.top_assists: table(
        "season_id player_name assists season_rank", (1, "Cy", 1, 1)
    ),
    matches.match_statistics: table(
        "match_id score total_goals total_cards",
        (1, "2-1", 3, 1),
        (2, "1-1", 2, 0),
        (5, "1-0", 1, 0),
    ),
    matches.match_cards: table(
        "list_no match_id score_text",
        (1, 5, "1 - 0"),
        (2, 4, None),
        (3, 2, "1 - 1"),
        (4, 1, "2 - 1"),
    ),
    directory.player_cards: table(
        "player_id nicknames height_cm",
        (1, ["B", "b"], 249),
        (2, [], 250),
        (3, [], None),
    ),
    directory.team_overview: table(
        "team_id player_ids n_staff n_seasons league_names n_matches n_followers",
        (1, [1, 2], 1, 2, ["Premier", "Élite"], 3, 2),
        (2, [], 0, 1, ["Premier"], 2, 0),
        (3, [], 0, 1, [], 3, 0),
    ),
    user_profiles: table(
        "user_id is_admin total_points total_predictions accuracy_percentage board_rank",
        (1, False, 1, 1, 0.0, 1),
        (2, False, 1, 3, 66.67, 2),
        (3, False, 0, 0, 0.0, None),
    ),
    unread_feed: table(
        "user_id feed_no activity_type related_match_id event_id n_unread",
        (1, 1, "match_result", 2, None, 3),
        (1, 2, "goal", 2, 1, 3),
        (1, 3, "goal", 2, 2, 3),
        (2, 1, "goal", 2, 2, 1),
    ),
    follow_checks: table(
        "request_id is_following",
        (1, True),
        (3, False),
        (4, True),
        (7, False),
        (8, False),
    ),
    match_features: table(
        "match_id result home_form away_form form_diff away_attack attack_diff gd_diff xg_diff away_xg_per_match",
        (1, "H", 4 / 3, 0.0, 0.0, 2.0, -1.0, -8.0, 1.5, 0.0),
    ),
    season_features: table(
        "team_season_id win_rate points_per_match attack_defense_ratio is_top_6 is_relegation_zone points",
        (1, 1 / 3, 4 / 3, 1.0, 1, 0, 4),
        (2, 0.5, 0.0, 0.0, 0, 1, 0),
        (3, 0.0, 0.0, 0.0, 0, 0, 7),
    ),
    match_season_check: table(
        "match_id derived_season_id n_candidates status",
        (1, 1, 1, "agrees"),
        (2, 1, 2, "agrees"),
        (3, 1, 2, "agrees"),
        (4, 2, 1, "other_season"),
        (5, None, 0, "no_season"),
    ),
    score_event_reconcile: table(
        "match_id score_goals raw_goals distinct_goals status",
        (1, 3, 4, 3, "doubled"),
        (2, 2, 3, 3, "surplus"),
        (3, 3, 0, 0, "missing"),
        (5, 1, 0, 0, "no_events"),
    ),
    value_violations: table(
        "table_name row_id column_name rule",
        ("teams", 2, "city", "length"),
        ("players", 2, "height_cm", "range"),
        ("players", 2, "player_position", "enum"),
        ("league_matches", 4, "p_away", "range"),
        ("app_users", 2, "username", "length"),
        ("app_users", 2, "email", "pattern"),
        ("app_users", 3, "email", "pattern"),
        ("user_predictions", 3, "prediction_type", "enum"),
    ),
    forecast_backtest: table(
        "season_id n_matches n_hits n_exact_scores hit_rate brier",
        (1, 2, 1, 1, 0.5, 0.56),
    ),
    model_request_checks: table(
        "request_id status",
        *enumerate(
            ["ok", "ok", "unknown_team", "invalid", "invalid", "no_user", "invalid"], 11
        ),
    ),
}


@pytest.fixture(scope="module")
def site_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), SITE_TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, site_dir, job):
    assert_same_rows(job(spark, site_dir).select(*EXPECTED[job][0]), EXPECTED[job])


@pytest.mark.parametrize(
    "job",
    [standings.standing_before_match, follow_checks],
    ids=lambda job: job.__name__,
)
def test_running_totals_hold_when_spark_merges_many_slices_into_one_partition(
    spark, site_dir, monkeypatch, job
):
    def finely_sliced(frame, order):
        return frame.repartitionByRange(16, *order).withColumn(
            "_slice", spark_partition_id()
        )

    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    monkeypatch.setattr(ordering, "_sliced", finely_sliced)
    assert_same_rows(job(spark, site_dir).select(*EXPECTED[job][0]), EXPECTED[job])


def test_a_fan_who_picks_every_minute_gets_one_pick_per_day_to_the_microsecond(
    spark, tmp_path
):
    pick = {
        "route": "pick_match",
        "user_id": 1,
        "team_id": 1,
        "away_team_id": 2,
        "predicted_outcome": "H",
    }
    times = [day(1) + timedelta(minutes=minute) for minute in range(30_000)]
    times[2 * 1440] -= timedelta(microseconds=1)
    requests = [
        {
            **pick,
            "request_id": minute,
            "received_at": time,
            "team_stats": STATS,
            "away_stats": STATS,
        }
        for minute, time in enumerate(times)
    ]
    judged = rows(
        pick_cooldown(
            spark, write_tables(tmp_path, {**SITE_TABLES, "api_requests": requests})
        )
    )
    assert len(judged) == len(requests) > MAX_SEQUENTIAL_REQUESTS
    assert sorted(row["request_id"] for row in judged if row["accepted"]) == [
        0,
        1440,
        *range(2881, 30_000, 1440),
    ]
