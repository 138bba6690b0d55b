"""Parse pages that contain a single data table: standings, squads and fixtures.

Parsing needs no shuffle: a page is exploded into its rows, and a row's cells stay together as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from touchline.functions import markup, site
from touchline.functions.entities import decode_entities
from touchline.plans.ingest.pages import (
    FIXTURES,
    PAGE_COLUMNS,
    SQUAD,
    STANDINGS,
    get_current_pages,
)
from touchline.plans.ingest.quarantine import accepted, filter_rejected
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

# Substring of the HTML `id` attribute that identifies the data table for each page kind.
TABLE_IDS = {STANDINGS: "standings", SQUAD: "stats_standard", FIXTURES: "sched"}

# Source column headings for league table stats and, in order of preference, for league position.
STAT_HEADINGS = {
    "points": "Pts",
    "wins": "W",
    "draws": "D",
    "losses": "L",
    "goals_for": "GF",
    "goals_against": "GA",
    "goal_diff": "GD",
}
POSITION_HEADINGS = ("Rk", "Pos", "Position")

ROW_METADATA_COLUMNS = ("page_id", "row_no", "season_id", "fetched_at")
NO_TABLE = "no_table"


def _find_data_table() -> Column:
    html, kind = col("html"), col("page_kind")

    def find_by_id(page_kind: str) -> Column:
        start_tag = markup.start_tag_pattern(
            "table", "id", f"(?i:{TABLE_IDS[page_kind]})"
        )
        return when(kind == page_kind, markup.first_element(html, "table", start_tag))

    def is_fallback(table: Column) -> Column:
        return (kind == FIXTURES) | (kind == STANDINGS) & markup.text(table).contains(
            "Squad"
        )

    return coalesce(
        *map(find_by_id, TABLE_IDS),
        get(F.filter(markup.outermost_elements(html, "table"), is_fallback), 0),
    )


def _extract_column_names(header: Column) -> Column:
    """Return column names from the header, suffixing duplicates with '.1', '.2' and so on."""

    def make_unique_name(text: Column, index: Column) -> Column:
        n_duplicates = size(
            F.filter(F.slice(header, 1, index), lambda previous: previous == text)
        )
        return when(n_duplicates > 0, concat_ws(".", text, n_duplicates)).otherwise(
            text
        )

    return transform(header, make_unique_name)


def _extract_report_href(row: Column) -> Column:
    anchors = F.filter(
        markup.flat_elements(row, "a"), lambda anchor: anchor.contains(site.MATCH_PATH)
    )
    report_links = F.filter(
        anchors,
        lambda anchor: site.is_match_link(
            markup.first_href(anchor), markup.text(anchor)
        ),
    )
    return decode_entities(markup.first_href(get(report_links, 0)))


def _extract_entity_href(row: Column) -> Column:
    """Extract the link to the team, player or match that a row describes."""
    kind = col("page_kind")
    return (
        when(kind == STANDINGS, markup.first_href(row, site.SQUAD_PATH))
        .when(kind == SQUAD, markup.first_href(row, site.PLAYER_PATH))
        .when(kind == FIXTURES, _extract_report_href(row))
    )


def extract_table_rows(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each page's data table into body rows with `row_no`, `columns` and `cells` arrays, and the entity `href`.

    Repeated header rows are dropped. A page without a usable table yields a single row with a `reject_reason`.
    The page's `passthrough_columns` are copied to each row.
    """
    table = col("table")
    header = col("header")
    page_columns = (*PAGE_COLUMNS, *passthrough_columns)
    return (
        pages.select(
            *page_columns,
            markup.flatten_nested_tables(_find_data_table()).alias("table"),
        )
        .withColumn(
            "header",
            markup.cell_texts(try_element_at(markup.header_rows(table), lit(-1))),
        )
        .withColumn("columns", _extract_column_names(header))
        .select(
            *page_columns,
            "header",
            "columns",
            posexplode(
                when(header.isNull(), array(lit(None))).otherwise(
                    markup.body_rows(table)
                )
            ),
        )
        .select(
            *page_columns,
            "header",
            "columns",
            when(header.isNotNull(), col("pos") + 1).alias("row_no"),
            _extract_entity_href(col("col")).alias("href"),
            # Explode blocks predicate pushdown, which would inline this into the filter and parse each row twice.
            explode(array(markup.cell_texts(col("col")))).alias("cells"),
            when(header.isNull(), NO_TABLE).alias("reject_reason"),
        )
        .filter(header.isNull() | (col("cells") != header))
        .drop("header")
    )


def _get_cell(heading: Column | str) -> Column:
    """Return the cell text under `heading`, or null if the cell is empty or the table has no such column."""
    return get("cells", array_position("columns", heading).cast("int") - 1)


def _with_required_columns(rows: DataFrame, **required: Column) -> DataFrame:
    """Add the `required` columns and drop rows where any is null (e.g. spacer rows), unless already rejected."""
    all_not_null = " and ".join(f"{name} is not null" for name in required)
    return rows.withColumns(required).filter(
        f"reject_reason is not null or {all_not_null}"
    )


def _coalesce_reject_reason(reason: Column) -> Column:
    return coalesce("reject_reason", reason).alias("reject_reason")


def standings_rows(rows: DataFrame) -> DataFrame:
    """Parse standings into one typed row per team. Missing stats default to 0; a non-integer stat rejects the row."""
    name_heading = get(
        F.filter("columns", lambda heading: heading.rlike("Squad|Team")), 0
    )
    linked_id = site.external_id(col("href"))
    stat_columns = {
        name: site.whole_number(coalesce(_get_cell(heading), lit("0")))
        for name, heading in STAT_HEADINGS.items()
    }
    has_invalid_stat = expr(" or ".join(f"{name} is null" for name in stat_columns))
    return (
        _with_required_columns(rows, team_name=_get_cell(name_heading))
        .withColumns(stat_columns)
        .select(
            *ROW_METADATA_COLUMNS,
            "team_name",
            coalesce(linked_id, site.fallback_team_id(col("team_name"))).alias(
                "team_ext_id"
            ),
            *stat_columns,
            coalesce(
                *[
                    site.whole_number(_get_cell(heading))
                    for heading in POSITION_HEADINGS
                ]
            ).alias("league_position"),
            _coalesce_reject_reason(when(has_invalid_stat, "bad_number")),
        )
    )


def squad_rows(rows: DataFrame) -> DataFrame:
    """Parse squads into one typed row per player. Players without an external ID are rejected."""
    shirt_number = when(array_contains("columns", "#"), _get_cell("#")).otherwise(
        _get_cell("Num")
    )
    return (
        _with_required_columns(rows, full_name=_get_cell("Player"))
        .withColumn("player_ext_id", site.external_id(col("href")))
        .select(
            *ROW_METADATA_COLUMNS,
            site.external_id(col("url")).alias("team_ext_id"),
            "player_ext_id",
            "full_name",
            site.position_name(_get_cell("Pos")).alias("player_position"),
            site.nationality_code(_get_cell("Nation")).alias("nationality"),
            site.birth_date_from_age(_get_cell("Age"), col("fetched_at")).alias("dob"),
            site.truncated_number(shirt_number).alias("shirt_number"),
            _coalesce_reject_reason(
                when(col("player_ext_id").isNull(), "no_player_id")
            ),
        )
    )


def fixture_rows(rows: DataFrame) -> DataFrame:
    """Parse fixtures into one typed row per completed match, i.e. one with a score and a match report."""

    def failed_to_parse(column: str, raw_value: Column) -> Column:
        return raw_value.isNotNull() & col(column).isNull()

    score_parts = col("halves")
    match_columns = {
        "match_ext_id": coalesce(site.external_id(col("report")), "report"),
        "match_date": site.calendar_date(_get_cell("Date")),
        "home_team": _get_cell("Home"),
        "away_team": _get_cell("Away"),
        "home_score": site.parse_goal_count(score_parts[0]),
        "away_score": site.parse_goal_count(score_parts[1]),
        "home_xg": site.expected_goals(_get_cell("xG")),
        "away_xg": site.expected_goals(_get_cell("xG.1")),
        "venue": _get_cell("Venue"),
    }
    reason = (
        when(
            failed_to_parse("home_score", score_parts)
            | failed_to_parse("away_score", score_parts),
            "bad_score",
        )
        .when(col("home_team").isNull() | col("away_team").isNull(), "no_team")
        .when(col("match_date").isNull(), "bad_date")
        .when(
            failed_to_parse("home_xg", _get_cell("xG"))
            | failed_to_parse("away_xg", _get_cell("xG.1")),
            "bad_xg",
        )
    )
    return (
        _with_required_columns(rows, score=_get_cell("Score"), report=col("href"))
        .withColumn("halves", site.score_halves(col("score")))
        .withColumns(match_columns)
        .select(*ROW_METADATA_COLUMNS, *match_columns, _coalesce_reject_reason(reason))
    )


# Parser for each page kind, converting the output of `extract_table_rows` into typed rows.
PARSERS = {STANDINGS: standings_rows, SQUAD: squad_rows, FIXTURES: fixture_rows}


def parse_current_pages(site_pages: DataFrame, kind: str) -> DataFrame:
    """Parse the current pages of the given `kind` into typed rows, both accepted and rejected."""
    return PARSERS[kind](extract_table_rows(get_current_pages(site_pages, [kind])))


def _load(warehouse: Warehouse, kind: str) -> DataFrame:
    rows = materialize(parse_current_pages(warehouse["site_pages"], kind))
    warehouse.commit(
        replace={
            f"parsed_{kind}": accepted(rows),
            f"parsed_{kind}_rejects": filter_rejected(rows),
        }
    )
    return warehouse[f"parsed_{kind}"].drop("fetched_at")


def page_table_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per data table cell on standings, squad and fixtures pages, and write the pages with no table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    rows = extract_table_rows(
        get_current_pages(warehouse["site_pages"], list(TABLE_IDS))
    )
    rows = materialize(
        rows.select("page_id", "row_no", "columns", "cells", "reject_reason")
    )
    warehouse.commit(
        replace={
            "pages_without_table": filter_rejected(rows).select(
                "page_id", "reject_reason"
            )
        }
    )
    return (
        accepted(rows)
        .select(
            "page_id",
            "row_no",
            "columns",
            posexplode(F.slice("cells", 1, size("columns"))),
        )
        .select(
            "page_id",
            "row_no",
            (col("pos") + 1).alias("col_no"),
            get("columns", "pos").alias("column_name"),
            col("col").alias("cell_text"),
        )
    )


def standings_page_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the league table pages into typed standings rows with each team's external ID, and write them."""
    return _load(Warehouse(spark, data_dir, output_dir), STANDINGS)


def squad_page_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the squad pages into players with cleaned position, nationality, birth date and shirt, and write them."""
    return _load(Warehouse(spark, data_dir, output_dir), SQUAD)


def fixtures_page_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the fixtures pages into completed matches with scores, expected goals and external ID, and write them."""
    return _load(Warehouse(spark, data_dir, output_dir), FIXTURES)
