"""Feature expressions for the match and season models, shared by training and scoring.

Rates divide by matches played plus one, so they are also defined for teams with no matches. All arithmetic uses
doubles, and a feature defaults to 0 on a null input or division by zero.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

# Model input columns, in feature vector order.
STANDING_FEATURES = (
    "home_advantage",
    "home_form",
    "away_form",
    "home_attack",
    "away_attack",
    "home_defense",
    "away_defense",
    "home_gd_per_game",
    "away_gd_per_game",
    "home_win_rate",
    "away_win_rate",
    "points_diff",
    "gd_diff",
    "form_diff",
    "attack_diff",
    "defense_diff",
    "home_points",
    "away_points",
    "home_gd",
    "away_gd",
)
MATCH_FEATURES = (
    *STANDING_FEATURES,
    "xg_diff",
    "home_xg_per_match",
    "away_xg_per_match",
)
SEASON_FEATURES = (
    "total_matches",
    "win_rate",
    "draw_rate",
    "loss_rate",
    "goals_per_match",
    "goals_conceded_per_match",
    "goal_diff_per_match",
    "points_per_match",
    "win_to_goal_ratio",
    "attack_defense_ratio",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_diff",
)

CLEAN_SHEETS_PER_WIN = 0.4
LAST_TOP_POSITION = 6
FIRST_RELEGATION_POSITION = 18


class TeamRecord(NamedTuple):
    """A team's season statistics: points, results, goals for and against, and goal difference."""

    points: Column
    wins: Column
    draws: Column
    losses: Column
    gf: Column
    ga: Column
    gd: Column

    @classmethod
    def of(cls, *columns: str) -> TeamRecord:
        return cls(*[col(column).cast("double") for column in columns])

    @classmethod
    def prefixed(cls, prefix: str) -> TeamRecord:
        """Build a record from prefixed columns such as `home_points`, or struct fields such as `team_stats.points`."""
        return cls.of(*[prefix + field for field in cls._fields])

    @property
    def played(self) -> Column:
        return self.wins + self.draws + self.losses


def _to_feature_columns(
    features: dict[str, Column], feature_names: tuple[str, ...]
) -> list[Column]:
    zero = lit(0.0)
    return [coalesce(features[name], zero).alias(name) for name in feature_names]


def _strength_metrics(record: TeamRecord) -> dict[str, Column]:
    smoothed_matches = record.played + 1
    totals = {
        "form": record.points,
        "attack": record.gf,
        "defense": record.ga,
        "gd_per_game": record.gd,
        "win_rate": record.wins,
    }
    rates = {
        name: try_divide(total, smoothed_matches) for name, total in totals.items()
    }
    return {**rates, "points": record.points, "gd": record.gd}


def standing_features(home: TeamRecord, away: TeamRecord) -> list[Column]:
    """Build the 20 match features that compare two teams' records."""
    features = {"home_advantage": lit(1.0)}
    for (name, home_value), away_value in zip(
        _strength_metrics(home).items(), _strength_metrics(away).values()
    ):
        features.update(
            {
                f"home_{name}": home_value,
                f"away_{name}": away_value,
                f"{name}_diff": home_value - away_value,
            }
        )
    return _to_feature_columns(features, STANDING_FEATURES)


def training_xg_features(home_xg: Column, away_xg: Column) -> list[Column]:
    """Build the three expected-goals (xG) features for training, treating a null xG as 0."""
    home, away = (coalesce(xg.cast("double"), lit(0.0)) for xg in (home_xg, away_xg))
    return [
        (home - away).alias("xg_diff"),
        home.alias("home_xg_per_match"),
        away.alias("away_xg_per_match"),
    ]


def serving_xg_features(home_xg: Column, away_xg: Column) -> list[Column]:
    """Build the xG features for scoring. All three are 0 unless both teams have a finite xG."""
    both_finite = (F.abs(home_xg) < float("inf")) & (F.abs(away_xg) < float("inf"))
    return training_xg_features(when(both_finite, home_xg), when(both_finite, away_xg))


def season_model_features(record: TeamRecord) -> list[Column]:
    """Build the 16 features used by the season models."""
    smoothed_matches = record.played + 1
    totals = {
        "win_rate": record.wins,
        "draw_rate": record.draws,
        "loss_rate": record.losses,
        "goals_per_match": record.gf,
        "goals_conceded_per_match": record.ga,
        "goal_diff_per_match": record.gd,
        "points_per_match": record.points,
    }
    features = {
        "total_matches": record.played,
        **{name: try_divide(total, smoothed_matches) for name, total in totals.items()},
        "win_to_goal_ratio": try_divide(record.wins, record.gf + 1),
        "attack_defense_ratio": try_divide(record.gf, record.ga + 1),
        "wins": record.wins,
        "draws": record.draws,
        "losses": record.losses,
        "goals_for": record.gf,
        "goals_against": record.ga,
        "goal_diff": record.gd,
    }
    return _to_feature_columns(features, SEASON_FEATURES)


def season_descriptors(record: TeamRecord, position: Column) -> list[Column]:
    """Build three descriptive season columns for analysts. These are not model inputs."""
    return [
        zeroifnull(record.wins * CLEAN_SHEETS_PER_WIN).alias("clean_sheets_estimate"),
        when(position <= LAST_TOP_POSITION, 1).otherwise(0).alias("is_top_6"),
        when(position >= FIRST_RELEGATION_POSITION, 1)
        .otherwise(0)
        .alias("is_relegation_zone"),
    ]
