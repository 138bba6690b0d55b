"""Validation rules for application data. Lengths are measured in code points and string comparisons are exact."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col

from touchline.functions.football import (
    DAILY_TYPES,
    POSITIONS,
    PROBABILITIES,
    SEASON_LONG_TYPES,
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column. Nulls pass every rule except `required`."""

    column: str
    kind: str
    holds: Callable[[Column], Column]

    def broken(self) -> Column:
        return self.holds(col(self.column)).eqNullSafe(False)


def required(column: str) -> Rule:
    return Rule(column, "required", lambda value: value.isNotNull())


def length(column: str, most: int, least: int = 0) -> Rule:
    return Rule(column, "length", lambda value: F.length(value).between(least, most))


def in_range(column: str, min_value: float, max_value: float) -> Rule:
    """Require a value within the inclusive bounds. NaN is rejected."""
    return Rule(column, "range", lambda value: value.between(min_value, max_value))


def at_least(column: str, min_value: int) -> Rule:
    return Rule(column, "range", lambda value: value >= min_value)


def one_of(column: str, values: Sequence[str]) -> Rule:
    return Rule(column, "enum", lambda value: value.isin(*values))


def matches_pattern(column: str, regex: str) -> Rule:
    """Require the entire value to match `regex`."""
    return Rule(column, "pattern", lambda value: value.rlike(rf"\A(?:{regex})\z"))


def any_violated(rules: Iterable[Rule]) -> Column:
    return reduce(or_, [rule.broken() for rule in rules])


def was_sent(column: str) -> Column:
    """Check whether a partial update includes `column` in its `sent_fields`."""
    return array_contains("sent_fields", column).eqNullSafe(True)


def any_sent_field_violated(rules: Iterable[Rule]) -> Column:
    """Like `any_violated`, but validate only the fields sent in a partial update."""
    return reduce(or_, [was_sent(rule.column) & rule.broken() for rule in rules])


EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"

# Constraints that stored rows must satisfy for the application to display them.
STORED_RULES = {
    "teams": (
        length("team_name", 100),
        length("stadium_name", 100),
        length("city", 100),
    ),
    "players": (
        length("full_name", 150),
        length("nationality", 50),
        one_of("player_position", POSITIONS),
        in_range("height_cm", 1, 249),
        in_range("weight_kg", 1, 199),
        in_range("shirt_number", 1, 99),
    ),
    "league_matches": (
        length("venue", 100),
        at_least("home_score", 0),
        at_least("away_score", 0),
        at_least("attendance", 0),
    ),
    "app_users": (
        length("username", 50, least=3),
        matches_pattern("email", EMAIL_PATTERN),
        length("full_name", 150),
    ),
    "user_predictions": (
        one_of("prediction_type", (*SEASON_LONG_TYPES, *DAILY_TYPES)),
    ),
}
FORECAST_RULES = tuple(in_range(f"forecast.{name}", 0, 1) for name in PROBABILITIES)
VALUE_RULES = {
    **STORED_RULES,
    "league_matches": (*STORED_RULES["league_matches"], *FORECAST_RULES),
}

ACTIVITY_TYPES = ("match_result", "goal", "team_news", "player_news")
FEED_RULES = (
    required("activity_type"),
    one_of("activity_type", ACTIVITY_TYPES),
    length("title", 255, least=1),
)

# Request validation: the rules above plus the column constraints of the target tables.
TEAM_RULES = (*STORED_RULES["teams"], required("team_name"), length("logo_url", 255))
PLAYER_RULES = (*STORED_RULES["players"], required("full_name"))
MATCH_RULES = (
    *STORED_RULES["league_matches"],
    required("match_date"),
    in_range("home_xg", -99.99, 99.99),
    in_range("away_xg", -99.99, 99.99),
)
NEW_MATCH_RULES = (
    *MATCH_RULES,
    required("season_id"),
    required("home_team_id"),
    required("away_team_id"),
)
SIGN_UP_RULES = (
    required("username"),
    required("email"),
    required("password_length"),
    length("email", 100),
    at_least("password_length", 6),
    *STORED_RULES["app_users"],
)
