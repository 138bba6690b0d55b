"""Remove the duplicates that the site's loader leaves in the event and line-up tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from touchline.operators.merge import deduplicate_by_key
from touchline.sources.schemas import EVENT_NATURAL_KEY, TABLES


def distinct_events(events: DataFrame) -> DataFrame:
    """Return the distinct natural keys of the events."""
    return events.select(*EVENT_NATURAL_KEY).distinct()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by natural key, keeping the row with the lowest id and adding the row count as `n_copies`."""
    return (
        events.groupBy(*EVENT_NATURAL_KEY)
        .agg(
            F.min("event_id").alias("event_id"),
            *[min_by(column, "event_id").alias(column) for column in ("xg", "xa")],
            count("*").alias("n_copies"),
        )
        .select(
            "match_id",
            "event_id",
            "event_minute",
            "event_type",
            "player_id",
            "team_id",
            "xg",
            "xa",
            "n_copies",
        )
    )


def get_latest_lineups(match_lineups: DataFrame) -> DataFrame:
    """Return the latest line-up row for each match and player."""
    keys = TABLES["match_lineups"].natural_key
    value_columns = [column for column in match_lineups.columns if column not in keys]
    return deduplicate_by_key(
        match_lineups, keys, ["lineup_id"], last=value_columns
    ).select(*match_lineups.columns)
