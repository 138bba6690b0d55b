"""Tests for scoreline forecasts and season finish probabilities."""

import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from statistics import mean

import numpy as np
import pytest

from tests.support.tables import (
    assert_same_rows,
    index_by,
    select_fields,
    rows,
    write_tables,
)
from touchline.plans.forecasts import finish_odds, scorelines
from touchline.sources.warehouse import Warehouse

SIDES = ("home", "away")
PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")


def match(match_id, home, away, score=(None, None), season_id=1, day=0, chances=None):
    forecast = chances and {
        name: None if p is None else Decimal(p)
        for name, p in zip(PROBABILITY_COLUMNS, chances)
    }
    match_fields = {
        "home_team_id": home,
        "away_team_id": away,
        "home_score": score[0],
        "away_score": score[1],
    }
    match_date = datetime(2023, 1, 1) + timedelta(days=day)
    return {
        "match_id": match_id,
        "season_id": season_id,
        "match_date": match_date,
        **match_fields,
        "forecast": forecast,
    }


def test_model_beats_league_mean_baseline_without_data_leakage(
    spark, tmp_path, output_dir
):
    rng, matches = np.random.default_rng(1), []
    strength = rng.normal(0, 0.3, 40)
    for n in range(3000):
        home, away = (rng.choice(20, 2, replace=False) + n % 2 * 20).tolist()
        score = rng.poisson(
            np.exp(
                np.array([0.4, 0.1])
                + np.array([1, -1]) * (strength[home] - strength[away])
            )
        )
        matches.append(
            match(n, home, away, score.tolist(), season_id=n % 2, day=n // 3)
        )
    matches += [
        match(3000, 1, 2, day=1001, chances=("0.5", "0.3", "0.2")),
        match(3001, 98, 99, season_id=7, day=1001),
    ]
    matches += [match(3002, 1, 2, (1, None)), match(3003, 1, 2, (-1, 0), day=900)]
    tables = {
        "league_matches": matches,
        "seasons": [{"season_id": n, "league_id": n} for n in range(2)],
    }
    actual = index_by(
        "match_id",
        scorelines.scoreline_model_train(
            spark, write_tables(tmp_path / "in", tables), output_dir
        ),
    )

    train_set = matches[: 547 * 3]
    test_set = matches[547 * 3 : 3000]
    assert {n: row["is_test"] for n, row in actual.items()} == {
        n: n < 3000 for n in range(547 * 3, 3002)
    }
    assert actual[3000]["base_home"] == pytest.approx(
        mean(row["home_score"] for row in train_set[1::2])
    )
    assert actual[3001]["base_away"] == pytest.approx(
        mean(row["away_score"] for row in train_set)
    )
    assert all(
        row[f"score_{side}"] == int(row[f"{side}_rate"])
        for row in actual.values()
        for side in SIDES
    )

    def mean_poisson_deviance(column_template):
        pairs = [
            (m[f"{side}_score"], actual[m["match_id"]][column_template.format(side)])
            for m in test_set
            for side in SIDES
        ]
        return mean(
            2 * ((goals and goals * math.log(goals / rate)) - goals + rate)
            for goals, rate in pairs
        )

    model_dir = f"{output_dir}/models"
    assert mean_poisson_deviance("{}_rate") < 0.9 * mean_poisson_deviance("base_{}")
    metrics = scorelines.scoreline_model_report(spark, model_dir).first()
    assert metrics == pytest.approx(
        (
            len(test_set),
            mean_poisson_deviance("{}_rate"),
            mean_poisson_deviance("base_{}"),
        )
    )
    stored_forecasts = {
        n: row["forecast"]
        for n, row in index_by(
            "match_id", Warehouse(spark, output_dir)["league_matches"]
        ).items()
    }
    assert {n for n in stored_forecasts if stored_forecasts[n]} == {3000, 3001} and len(
        stored_forecasts
    ) == len(matches)
    expected = {
        **select_fields(actual[3000], ["score_home", "score_away"]),
        **matches[3000]["forecast"],
    }
    assert select_fields(stored_forecasts[3000], expected) == expected

    # Check for leakage: null out one result and inflate the home score and xG of simultaneous and later matches.
    inflated_matches = [
        {**row, "home_score": 9, "home_xg": Decimal(9)} for row in matches[2101:3000]
    ]
    altered_matches = [
        *matches[:2100],
        {**matches[2100], "home_score": None, "away_score": None},
        *inflated_matches,
    ]
    data_dir = write_tables(
        tmp_path / "altered", {**tables, "league_matches": altered_matches}
    )
    refreshed_df = scorelines.scoreline_refresh(spark, data_dir, model_dir)
    assert_same_rows(refreshed_df, [select_fields(actual[2100], refreshed_df.columns)])


@pytest.mark.parametrize("scores", [[], [(0, 0)], [(2**31 - 1, 0)]])
def test_rates_are_finite_and_positive_with_minimal_history(spark, tmp_path, scores):
    matches = [
        match(0, 1, 2, day=2_900_000),
        *[match(1, 1, 2, score, day=-100_000) for score in scores],
    ]
    (row,) = rows(
        scorelines.scoreline_model_train(
            spark, write_tables(tmp_path, {"league_matches": matches})
        )
    )
    assert all(0 < row[f"{side}_rate"] < 100 for side in SIDES)


def brute_force_probabilities(matches):
    """Compute exact expected points and finish probabilities by enumerating all outcomes of the unplayed matches."""
    played = [
        row for row in matches if None not in (row["home_score"], row["away_score"])
    ]
    signs = np.sign([row["home_score"] - row["away_score"] for row in played])
    base_rates = [(signs == sign).mean() for sign in (1, 0, -1)]
    unplayed = [
        row for row in matches if row["home_score"] is row["away_score"] is None
    ]
    odds = {}
    for season in {row["season_id"] for row in unplayed}:
        results, fixtures = (
            [row for row in subset if row["season_id"] == season]
            for subset in (played, unplayed)
        )
        standings = {
            row[f"{side}_team_id"]: np.zeros(3, int)
            for row in results + fixtures
            for side in SIDES
        }
        for row, (side, opponent) in product(results, (SIDES, SIDES[::-1])):
            goal_diff = row[f"{side}_score"] - row[f"{opponent}_score"]
            standings[row[f"{side}_team_id"]] += (
                3 * (goal_diff > 0) + (goal_diff == 0),
                goal_diff,
                row[f"{side}_score"],
            )
        odds |= {
            (season, team): np.array([stats[0], 0.0, 0, 0, 0])
            for team, stats in standings.items()
        }
        for outcomes in product(range(3), repeat=len(fixtures)):
            probability, points = 1, Counter(
                {team: stats[0] for team, stats in standings.items()}
            )
            for row, outcome in zip(fixtures, outcomes):
                forecast = [
                    (row["forecast"] or {}).get(name) for name in PROBABILITY_COLUMNS
                ]
                weights = (
                    base_rates
                    if None in forecast or min(forecast) < 0 or not any(forecast)
                    else forecast
                )
                probability *= float(weights[outcome] / sum(weights))
                points[row["home_team_id"]] += (3, 1, 0)[outcome]
                points[row["away_team_id"]] += (0, 1, 3)[outcome]
            for rank, team in enumerate(
                sorted(
                    standings,
                    key=lambda team: (-points[team], *-standings[team][1:], team),
                ),
                1,
            ):
                odds[season, team] += probability * np.array(
                    [0, points[team], rank == 1, rank <= 6, rank >= 18]
                )
    return odds


@pytest.mark.parametrize("rows_per_task", [1000, 10])
def test_simulated_odds_approximate_exact_odds_in_one_or_many_tasks(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(finish_odds, "MAX_ROWS_PER_TASK", rows_per_task)
    matches = [match(n, 2 * n + 1, 2 * n + 2, (n % 3, n % 2)) for n in range(10)]
    forecasts = [
        ("0.5", "0.3", "0.2"),
        ("2", "0", "1"),
        ("0", "0", "0"),
        ("0.9", None, "0.1"),
        ("-1", "1", "1"),
        None,
    ]
    pairs = [(5, 17), (19, 21), (1, 20), (3, 3), (13, 2), (6, 7)]
    matches += [
        match(10 + n, *pair, chances=forecast)
        for n, (pair, forecast) in enumerate(zip(pairs, forecasts))
    ]
    matches += [
        match(20, 1, 99, (1, None)),
        match(21, 1, 2, (1, 0), season_id=2),
        match(22, 4, 3, season_id=-3),
    ]
    actual = finish_odds.season_finish_odds(
        spark, write_tables(tmp_path, {"league_matches": matches})
    ).collect()
    expected = brute_force_probabilities(matches)
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        assert row[2:4] == pytest.approx(expected[row[:2]][:2])
        assert row[4:] == pytest.approx(expected[row[:2]][2:], abs=0.02)
    assert sum(row.p_champion for row in actual) == pytest.approx(2)
    assert sum(0.1 < row.p_relegation < 0.9 for row in actual) > 1


def test_outcomes_are_equally_likely_without_prior_results(spark, tmp_path):
    odds_df = finish_odds.season_finish_odds(
        spark, write_tables(tmp_path / "one", {"league_matches": [match(1, 1, 2)]})
    )
    assert sorted(odds_df.collect())[1][2:] == pytest.approx(
        (0, 4 / 3, 1 / 3, 1, 0), abs=0.02
    )
    assert (
        finish_odds.season_finish_odds(
            spark, write_tables(tmp_path / "none", {})
        ).collect()
        == []
    )
