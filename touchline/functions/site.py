"""Parsers for the statistics site's URLs, IDs, numbers and player details. Unparseable input returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    length,
    lit,
    lower,
    make_date,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    translate,
    trim,
    try_element_at,
    upper,
    when,
    year,
)

# URL and link text substrings that identify the type of page a link points to.
SQUAD_PATH = "/en/squads/"
PLAYER_PATH = "/en/players/"
MATCH_PATH = "/en/matches/"
MATCH_LINK_TEXT = "match report"
STANDINGS_PAGE_NAME = "League-Stats"
FIXTURES_PAGE_NAME = "schedule/League-Scores-and-Fixtures"

# The site's position codes. Unknown codes default to midfielder.
POSITION_CODES = {
    "GK": "Goalkeeper",
    "DF": "Defender",
    "MF": "Midfielder",
    "FW": "Forward",
}

MAX_XG = Decimal("99.99")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def external_id(url: Column) -> Column:
    """Extract the site's team, player or match ID, a path segment of eight hex digits."""
    return _extract_or_null(url, "/([a-f0-9]{8})/")


def fallback_team_id(team_name: Column) -> Column:
    """Derive a fallback external ID for a team listed without a link."""
    return concat(lit("team_"), translate(lower(team_name), " ", "_"))


def absolute_url(href: Column, page_url: Column) -> Column:
    """Prepend the page's scheme and host to `href` if it starts with a slash."""
    origin = regexp_extract(page_url, "^([^:/?#]+://[^/?#]*)", 1)
    return when(href.startswith("/"), concat(origin, href)).otherwise(href)


def fixtures_url(standings_url: Column) -> Column:
    return replace(standings_url, lit(STANDINGS_PAGE_NAME), lit(FIXTURES_PAGE_NAME))


def is_match_link(href: Column, link_text: Column) -> Column:
    return href.contains(MATCH_PATH) & link_text.rlike(f"(?i){MATCH_LINK_TEXT}")


def classify_link(href: Column, link_text: Column) -> Column:
    """Classify a link as 'squad', 'player' or 'match'. Return null for any other link."""
    return (
        when(href.contains(SQUAD_PATH), "squad")
        .when(href.contains(PLAYER_PATH), "player")
        .when(is_match_link(href, link_text), "match")
    )


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer such as '12', '+7' or '-3'."""
    return _extract_or_null(text, r"\A([+-]?[0-9]{1,9})\z").cast("int")


def truncated_number(text: Column) -> Column:
    """Parse an unsigned number and truncate it to an integer, e.g. '8.0' becomes 8."""
    return _extract_or_null(text, r"\A([0-9]{1,9})(?:\.[0-9]+)?\z").cast("int")


def calendar_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd date, returning null for invalid dates."""
    return _extract_or_null(text, r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z").try_cast(
        "date"
    )


def expected_goals(text: Column) -> Column:
    """Parse an unsigned xG value of at most 99.99, rounded half up to two decimal places."""
    unrounded_xg = _extract_or_null(text, r"\A([0-9]+(?:\.[0-9]+)?)\z").try_cast(
        "decimal(38,35)"
    )
    return when(unrounded_xg <= MAX_XG, unrounded_xg.try_cast("decimal(4,2)"))


def score_halves(text: Column) -> Column:
    """Split a score on an en dash, falling back to a hyphen. Return null unless there are exactly two parts."""
    dash_parts = split(text, "–")
    hyphen_parts = split(text, "-")
    return when(size(dash_parts) == 2, dash_parts).when(
        size(hyphen_parts) == 2, hyphen_parts
    )


def parse_goal_count(score_part: Column) -> Column:
    """Parse the goal count from one element of `score_halves`."""
    return _extract_or_null(trim(score_part), r"\A([0-9]{1,9})\z").cast("int")


def position_name(text: Column) -> Column:
    """Return a player's primary position from the first code in a list such as 'FW,MF'."""
    position_map = create_map(
        *[lit(part) for pair in POSITION_CODES.items() for part in pair]
    )
    return coalesce(
        try_element_at(position_map, upper(substring(text, 1, 2))),
        lit(POSITION_CODES["MF"]),
    )


def nationality_code(text: Column) -> Column:
    """Extract a three-letter country code from text such as 'eng ENG'."""
    nation = regexp_replace(text, r" [A-Z]{3}\z", "")
    return when(length(nation) >= 3, upper(substring(nation, 1, 3)))


def birth_date_from_age(age: Column, observed_at: Column) -> Column:
    """Estimate the birth date as 1 January of the birth year, given an age in years and days such as '23-145'."""
    years = truncated_number(trim(substring_index(age, "-", 1)))
    return when(years < 1000, make_date(year(observed_at) - years, lit(1), lit(1)))


def goal_minutes(note: Column) -> Column:
    """Extract the minute of each "name minute'" in a scorer note, skipping added time ("45+2'") and bare minutes."""
    # A goal can only follow a comma or the previous goal. Anchoring the regex there keeps matching linear.
    return regexp_extract_all(
        note, lit(r"(?:\G|(?<=,))[^,]+? ([0-9]{1,9})['′]"), 1
    ).cast("array<int>")


def first_minute(note: Column) -> Column:
    """Extract the first number in a scorer note."""
    return _extract_or_null(note, r"\A[^0-9]*+([0-9]{1,9})(?![0-9])").cast("int")


def goal_kind(note: Column) -> Column:
    """Classify a goal as an own goal, penalty or regular goal. Any 'pen' counts as a penalty, even inside a name."""
    lowered = lower(note)
    return (
        when(lowered.contains("own goal"), "Own Goal")
        .when(lowered.contains("pen"), "Penalty Goal")
        .otherwise("Goal")
    )
