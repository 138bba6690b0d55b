"""Directories of teams and players, and lookups by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from touchline.operators.joins import union_all
from touchline.operators.ordering import (
    MAX_PAGE_SIZE,
    add_row_number,
    add_group_row_number,
    page,
    page_number,
)
from touchline.plans.league.matches import TEAM_COLUMNS
from touchline.plans.requests import route_entity, get_route_requests, target_id
from touchline.sources.warehouse import Tables, Warehouse

PLAYER_COLUMNS = (
    "player_id",
    "full_name",
    "dob",
    "nationality",
    "player_position",
    "height_cm",
    "weight_kg",
    "shirt_number",
)


def _or_empty_array(column: Column | str) -> Column:
    return coalesce(column, array())


def teams_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return one page of the team list."""
    return page(
        Warehouse(spark, data_dir)["teams"].select(*TEAM_COLUMNS),
        ["team_id"],
        skip,
        limit,
        "list_no",
    )


def players_page(
    spark: SparkSession,
    data_dir: str,
    skip: int = 0,
    limit: int = MAX_PAGE_SIZE,
    team_id: int | None = None,
) -> DataFrame:
    """Return one page of the player list, optionally filtered by team."""
    players = Warehouse(spark, data_dir)["players"]
    if team_id is not None:
        players = players.filter(col("team_id") == team_id)
    return page(
        players.select(*PLAYER_COLUMNS, "team_id", "ext_id"),
        ["player_id"],
        skip,
        limit,
        "list_no",
    )


def player_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players in pages of 100, each with their nicknames and a nested team struct."""
    tables = Warehouse(spark, data_dir)
    nicknames = _or_empty_array(sort_array(array_distinct(array_compact("nicknames"))))
    players = tables["players"].select(
        *PLAYER_COLUMNS, nicknames.alias("nicknames"), "team_id"
    )
    return (
        add_row_number(players, ["player_id"], "list_no")
        .join(
            tables["teams"].select("team_id", struct(*TEAM_COLUMNS).alias("team")),
            "team_id",
            "left",
        )
        .select(
            *PLAYER_COLUMNS,
            "nicknames",
            "team",
            page_number(col("list_no")).alias("page_no"),
        )
    )


def team_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's squad, staff, leagues, matches and followers.

    Each table is aggregated to one row per team before joining, which avoids join fan-out for popular teams.
    A squad's player IDs must fit in a single row; `team_rosters` has no such limit.
    """
    tables = Warehouse(spark, data_dir)
    squads = (
        tables["players"]
        .groupBy("team_id")
        .agg(sort_array(collect_list("player_id")).alias("player_ids"))
    )
    seasons = (
        tables["team_seasons"]
        .join(tables["seasons"], "season_id", "left")
        .groupBy("team_id")
        .agg(
            count("*").alias("n_seasons"),
            sort_array(collect_set("league_name")).alias("league_names"),
        )
    )
    matches = (
        tables["league_matches"]
        .select(
            explode(array_distinct(array("home_team_id", "away_team_id"))).alias(
                "team_id"
            )
        )
        .groupBy("team_id")
        .agg(count("*").alias("n_matches"))
    )
    followers = (
        tables["user_follows"]
        .groupBy("team_id")
        .agg(count_distinct("user_id").alias("n_followers"))
    )
    overview = tables["teams"].select(
        "team_id",
        "team_name",
        size(_or_empty_array(array_compact("staff"))).cast("bigint").alias("n_staff"),
    )
    for team_aggregate in (squads, seasons, matches, followers):
        overview = overview.join(team_aggregate, "team_id", "left")
    return overview.select(
        "team_id",
        "team_name",
        _or_empty_array("player_ids").alias("player_ids"),
        "n_staff",
        zeroifnull("n_seasons").alias("n_seasons"),
        _or_empty_array("league_names").alias("league_names"),
        zeroifnull("n_matches").alias("n_matches"),
        zeroifnull("n_followers").alias("n_followers"),
    )


def get_team_members(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Return each team's players, numbered by ID, and staff, numbered in array order after dropping nulls."""
    team_columns = ["team_id", "team_name"]
    person_columns = ["full_name", "dob", "nationality"]
    profiles = players.select(
        "team_id",
        "player_id",
        *person_columns,
        col("player_position").alias("job_title"),
    )
    squads = add_group_row_number(
        profiles.join(teams.select(*team_columns), "team_id"),
        ["team_id"],
        ["player_id"],
        "list_no",
    )
    staff = teams.select(
        *team_columns, posexplode(array_compact("staff")).alias("place", "member")
    ).select(
        *team_columns, "member.*", (col("place").cast("bigint") + 1).alias("list_no")
    )
    members_by_type = {"player": squads, "staff": staff}
    members = union_all(
        df.withColumn("member_type", lit(member_type))
        for member_type, df in members_by_type.items()
    )
    return members.select(
        *team_columns,
        "member_type",
        "list_no",
        "player_id",
        *person_columns,
        "job_title",
    )


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's players and staff as one row per person, so squad size is unbounded.

    A player's `job_title` is their position, and staff have no `player_id`. Players without a known team are excluded.
    """
    tables = Warehouse(spark, data_dir)
    return get_team_members(tables["teams"], tables["players"])


def build_entity_entries(tables: Tables) -> DataFrame:
    """Build one lookup entry per team, player and match."""

    def select_entries(entity: str, table: str, detail_column: Column) -> DataFrame:
        key_columns = [
            lit(entity).alias("entity"),
            col(f"{entity}_id").alias("entity_id"),
        ]
        return tables[table].select(
            *key_columns, lit(True).alias("found"), detail_column, "ext_id"
        )

    return union_all(
        [
            select_entries("team", "teams", col("team_name").alias("entity_name")),
            select_entries("player", "players", col("full_name").alias("entity_name")),
            select_entries("match", "league_matches", col("match_date")),
        ]
    )


def get_lookup_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated team, player and match lookup requests with their `entity` and `entity_id`."""
    routes = ["get_team", "get_player", "get_match"]
    return get_route_requests(
        requests, routes, route_entity().alias("entity"), target_id().alias("entity_id")
    )


def resolve_lookups(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join requests from `get_lookup_requests` to entries from `build_entity_entries`, flagging those found."""
    return (
        requests.join(entries, ["entity", "entity_id"], "left")
        .withColumn("found", col("found").isNotNull())
        .select(
            "request_id",
            "entity",
            "entity_id",
            "found",
            "entity_name",
            "match_date",
            "ext_id",
        )
    )


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all team, player and match lookups by ID, including those for IDs that do not exist."""
    tables = Warehouse(spark, data_dir)
    return resolve_lookups(
        get_lookup_requests(tables["api_requests"]), build_entity_entries(tables)
    )
