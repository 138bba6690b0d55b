"""Table definitions for the football site: schemas, keys, foreign keys and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

CASCADE = "cascade"
SET_NULL = "set null"

STANDINGS_STATS = (
    "points",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_diff",
)

# Events that match on these columns are duplicates, regardless of their ids.
EVENT_NATURAL_KEY = ("match_id", "event_minute", "event_type", "player_id", "team_id")

# Requests are applied in this order.
REQUEST_ORDER = ("received_at", "request_id")


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of `parent`, with its ON DELETE action."""

    column: str
    parent: str
    on_delete: str = CASCADE


@dataclass(frozen=True)
class Table:
    """A table definition. The primary `key`, the `natural_key` and each column in `unique_names` should be unique."""

    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    unique_names: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)


# In dependency order: parent tables precede the tables that reference them.
DATABASE_TABLES = {
    "seasons": Table(
        schema="""season_id bigint, season_year string, start_date date, end_date date, league_id bigint,
            league_name string, country string, tier int, standings_url string""",
        key=("season_id",),
        required=("season_id", "season_year"),
        natural_key=("league_id", "season_year"),
    ),
    "teams": Table(
        schema="""team_id bigint, team_name string, founded_year int, stadium_name string, city string,
            logo_url string, ext_id string,
            staff array<struct<full_name: string, dob: date, nationality: string, job_title: string>>""",
        key=("team_id",),
        required=("team_id", "team_name"),
        natural_key=("ext_id",),
        unique_names=("team_name",),
    ),
    "players": Table(
        schema="""player_id bigint, full_name string, dob date, nationality string, player_position string,
            height_cm int, weight_kg int, shirt_number int, team_id bigint, ext_id string, nicknames array<string>""",
        key=("player_id",),
        required=("player_id", "full_name"),
        natural_key=("ext_id",),
        foreign_keys=(ForeignKey("team_id", "teams", SET_NULL),),
    ),
    "team_seasons": Table(
        schema="""team_season_id bigint, team_id bigint, season_id bigint, points int, wins int, draws int,
            losses int, goals_for int, goals_against int, goal_diff int, league_position int""",
        key=("team_season_id",),
        required=("team_season_id", "team_id", "season_id"),
        natural_key=("team_id", "season_id"),
        foreign_keys=(
            ForeignKey("team_id", "teams"),
            ForeignKey("season_id", "seasons"),
        ),
        defaults=dict.fromkeys(STANDINGS_STATS, 0),
    ),
    "league_matches": Table(
        schema="""match_id bigint, match_date timestamp_ntz, season_id bigint, home_team_id bigint,
            away_team_id bigint, home_score int, away_score int, home_xg decimal(4,2), away_xg decimal(4,2),
            venue string, attendance int, referee string, ext_id string,
            forecast struct<predicted_at: timestamp_ntz, score_home: int, score_away: int,
                p_home: decimal(5,4), p_draw: decimal(5,4), p_away: decimal(5,4)>""",
        key=("match_id",),
        required=(
            "match_id",
            "match_date",
            "season_id",
            "home_team_id",
            "away_team_id",
        ),
        natural_key=("home_team_id", "away_team_id", "match_date"),
        foreign_keys=(
            ForeignKey("season_id", "seasons"),
            ForeignKey("home_team_id", "teams"),
            ForeignKey("away_team_id", "teams"),
        ),
    ),
    "match_lineups": Table(
        schema="""lineup_id bigint, match_id bigint, player_id bigint, team_id bigint, is_starter boolean,
            position_in_match string, minutes_played int""",
        key=("lineup_id",),
        required=("lineup_id", "match_id", "player_id", "team_id"),
        natural_key=("match_id", "player_id"),
        foreign_keys=(
            ForeignKey("match_id", "league_matches"),
            ForeignKey("player_id", "players"),
            ForeignKey("team_id", "teams"),
        ),
        defaults={"minutes_played": 0},
    ),
    "match_events": Table(
        schema="""match_id bigint, event_id bigint, event_minute int, event_type string, xg decimal(4,3),
            xa decimal(4,3), player_id bigint, team_id bigint""",
        key=("match_id", "event_id"),
        required=("match_id", "event_id"),
        natural_key=EVENT_NATURAL_KEY,
        foreign_keys=(
            ForeignKey("match_id", "league_matches"),
            ForeignKey("player_id", "players", SET_NULL),
            ForeignKey("team_id", "teams"),
        ),
    ),
    "app_users": Table(
        schema="""user_id bigint, username string, email string, full_name string, is_admin boolean,
            is_active boolean, profile_picture_url string, created_at timestamp_ntz, last_login timestamp_ntz""",
        key=("user_id",),
        required=("user_id", "username", "email"),
        natural_key=("email",),
        unique_names=("username",),
        defaults={"is_admin": False, "is_active": True},
    ),
    "user_follows": Table(
        schema="user_id bigint, team_id bigint, player_id bigint, followed_at timestamp_ntz",
        key=("user_id", "team_id", "player_id"),
        required=("user_id",),
        foreign_keys=(
            ForeignKey("user_id", "app_users"),
            ForeignKey("team_id", "teams"),
            ForeignKey("player_id", "players"),
        ),
    ),
    "user_predictions": Table(
        schema="""prediction_id bigint, user_id bigint, season_id bigint, prediction_type string,
            predicted_team_id bigint, predicted_player_id bigint, predicted_value int, created_at timestamp_ntz,
            is_correct boolean, points_earned int""",
        key=("prediction_id",),
        required=("prediction_id", "user_id", "season_id", "prediction_type"),
        natural_key=("user_id", "season_id", "prediction_type"),
        foreign_keys=(
            ForeignKey("user_id", "app_users"),
            ForeignKey("season_id", "seasons"),
            ForeignKey("predicted_team_id", "teams", SET_NULL),
            ForeignKey("predicted_player_id", "players", SET_NULL),
        ),
        defaults={"points_earned": 0},
    ),
}

_REQUEST_STATS_TYPE = "struct<points: int, wins: int, draws: int, losses: int, gf: int, ga: int, gd: int, xg: double>"

LOG_TABLES = {
    "api_requests": Table(
        schema=f"""request_id bigint, received_at timestamp_ntz, route string, user_id bigint, team_id bigint,
            away_team_id bigint, player_id bigint, match_id bigint, season_id bigint, predicted_outcome string,
            predicted_points int, predicted_position int, team_stats {_REQUEST_STATS_TYPE}, away_stats {_REQUEST_STATS_TYPE},
            payload struct<username: string, email: string, password_length: int, full_name: string,
                team_name: string, founded_year: int, stadium_name: string, city: string, logo_url: string,
                dob: date, nationality: string, player_position: string, height_cm: int, weight_kg: int,
                shirt_number: int, match_date: timestamp_ntz, venue: string, home_score: int, away_score: int,
                home_xg: double, away_xg: double, attendance: int>,
            sent_fields array<string>""",
        key=("request_id",),
        required=("request_id", "received_at", "route"),
        natural_key=("request_id",),
    ),
    "site_pages": Table(
        schema="""page_id bigint, url string, page_kind string, season_id bigint, fetched_at timestamp_ntz,
            http_status int, html string""",
        key=("page_id",),
        required=("page_id", "url", "page_kind", "fetched_at"),
    ),
    "reserved_ids": Table(
        schema="request_id bigint, user_id bigint, team_id bigint, player_id bigint, match_id bigint",
        key=("request_id",),
        required=("request_id",),
    ),
}

TABLES = {**DATABASE_TABLES, **LOG_TABLES}
