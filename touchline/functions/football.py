"""Business rules for football results and the prediction game."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, call_function, col, concat, lit, when

HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"
# A result's class label is its index in this alphabetically sorted tuple.
OUTCOMES = (AWAY_WIN, DRAW, HOME_WIN)
PROBABILITIES = ("p_home", "p_draw", "p_away")

POINTS_PER_WIN = 3

GOAL, ASSIST = "Goal", "Assist"
POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")

# Prediction types: two are scored on submission, and four at the end of the season.
MATCH_OUTCOME = "match_outcome"
SEASON_PERFORMANCE = "season_performance"
DAILY_TYPES = (MATCH_OUTCOME, SEASON_PERFORMANCE)
SEASON_LONG_TYPES = ("season_winner", "top_scorer", "top_assists", "golden_boot")

# Above this points gap, the game overrides the model with fixed probabilities: (leader wins, draw, leader loses).
MISMATCH_POINTS_GAP = 10
MISMATCH_PROBABILITIES = (0.85, 0.10, 0.05)

# Season pick tolerances: a fraction of the model's predicted points, and a number of league positions.
POINTS_TOLERANCE = 0.05
POSITION_TOLERANCE = 1


def is_played() -> Column:
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def match_result() -> Column:
    """Return H, D or A based on `home_score` and `away_score`, or null if either is null."""
    home = col("home_score")
    away = col("away_score")
    return (
        when(home > away, HOME_WIN).when(home < away, AWAY_WIN).when(home == away, DRAW)
    )


def format_score(separator: str) -> Column:
    """Format the score for display, or return null if either team's score is null."""
    return concat(
        col("home_score").cast("string"),
        lit(separator),
        col("away_score").cast("string"),
    )


def total_goals() -> Column:
    return col("home_score").cast("bigint") + col("away_score")


def outcome_label(result: Column) -> Column:
    """Encode a result as a class label: 0 for an away win, 1 for a draw, 2 for a home win."""
    return (array_position(lit(list(OUTCOMES)), result) - 1).cast("int")


def most_likely_outcome() -> Column:
    """Return the most likely outcome from `p_home`, `p_draw` and `p_away`. Ties resolve to home, then away."""
    home, draw, away = map(col, PROBABILITIES)
    return (
        when((home >= draw) & (home >= away), HOME_WIN)
        .when(away >= draw, AWAY_WIN)
        .otherwise(DRAW)
    )


def mismatch_override(home_points: Column, away_points: Column) -> dict[str, Column]:
    """Return an `overridden` flag and the three probabilities, using fixed values above `MISMATCH_POINTS_GAP`."""
    points_gap = home_points.cast("bigint") - away_points
    probabilities = {
        name: when(points_gap > MISMATCH_POINTS_GAP, p_if_home_leads)
        .when(points_gap < -MISMATCH_POINTS_GAP, p_if_away_leads)
        .otherwise(col(name))
        for name, p_if_home_leads, p_if_away_leads in zip(
            PROBABILITIES, MISMATCH_PROBABILITIES, reversed(MISMATCH_PROBABILITIES)
        )
    }
    return {"overridden": F.abs(points_gap) > MISMATCH_POINTS_GAP, **probabilities}


def season_pick_is_close(
    points: Column, position: Column, model_points: Column, model_position: Column
) -> Column:
    """Check whether a season pick is within tolerance of the model predictions. False unless `model_points` > 0."""
    points_close = F.abs(points - model_points) / model_points <= POINTS_TOLERANCE
    position_close = F.abs(position - model_position) <= POSITION_TOLERANCE
    return when(model_points > 0, points_close & position_close).otherwise(False)


def accuracy_percentage(correct: Column, total: Column) -> Column:
    """Return 100 * correct / total, rounded half up to two decimals using integer arithmetic, or 0 if `total` is 0."""
    basis_points = call_function(
        "div", correct.cast("bigint") * 20_000 + total, total * 2
    )
    return when(total > 0, basis_points / 100).otherwise(0.0)
