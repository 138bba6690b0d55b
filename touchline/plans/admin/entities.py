"""Entity types that admins can edit: teams, players and matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.rules import MATCH_RULES, PLAYER_RULES, TEAM_RULES, Rule


@dataclass(frozen=True)
class Entity:
    """An entity type: its `name` in routes, its table, its admin-editable `fields` and their validation rules."""

    name: str
    table: str
    fields: tuple[str, ...]
    rules: tuple[Rule, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    def sent_values(self) -> list[Column]:
        """Return columns that extract each field from a request, rounding expected goals to their stored precision."""

        def extract_field(field: str) -> Column:
            raw_value = col(field if field == "team_id" else f"payload.{field}")
            return (
                F.round(raw_value, 2) if field.endswith("_xg") else raw_value
            ).alias(field)

        return [extract_field(field) for field in self.fields]


TEAM = Entity(
    "team",
    "teams",
    ("team_name", "founded_year", "stadium_name", "city", "logo_url"),
    TEAM_RULES,
)
PLAYER = Entity(
    "player",
    "players",
    (
        "full_name",
        "dob",
        "nationality",
        "player_position",
        "height_cm",
        "weight_kg",
        "shirt_number",
        "team_id",
    ),
    PLAYER_RULES,
)
MATCH = Entity(
    "match",
    "league_matches",
    (
        "match_date",
        "venue",
        "home_score",
        "away_score",
        "home_xg",
        "away_xg",
        "attendance",
    ),
    MATCH_RULES,
)
ENTITIES = (TEAM, PLAYER, MATCH)
