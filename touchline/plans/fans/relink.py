"""Propagate deletes and a full reload to the feed, and report the outcome for each feed item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.operators.joins import translate, union_all
from touchline.plans.admin.deletes import apply_deletes
from touchline.plans.fans.feed import to_feed_items, build_full_feed
from touchline.plans.fans.feed_upkeep import (
    BATCH_FEED,
    REFERENCE_COLUMNS,
    join_references,
    distinct_references,
)
from touchline.plans.ingest.relinking import RELINKED
from touchline.plans.ingest.season import ALL_BUT_SEASONS, ingest
from touchline.plans.stages import StageTracker, fingerprint_files
from touchline.sources.schemas import TABLES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

_ORIGINAL_FEED_PATH = "feed_relink/original"


def _relink_outcomes(tables: Tables) -> DataFrame:
    """Return the outcome of each original feed item, based on the committed feed and football tables."""
    references = distinct_references(tables[BATCH_FEED])
    ext_id_cols = {
        table: f"{column.split('_')[1]}_ext_id"
        for table, column in REFERENCE_COLUMNS.items()
    }
    for table, ext_id_col in ext_id_cols.items():
        references = translate(
            references,
            REFERENCE_COLUMNS[table],
            tables[table].select(*TABLES[table].key, "ext_id"),
            ext_id_col,
        )
    relinked = join_references(tables[BATCH_FEED], materialize(references)).withColumn(
        "effect", lit(RELINKED)
    )
    original_feed = tables[_ORIGINAL_FEED_PATH].select(
        "activity_id", col("related_match_id").alias("old_match_id")
    )
    return (
        union_all(
            [relinked, tables[f"{BATCH_FEED}_removed"]]
            if f"{BATCH_FEED}_removed" in tables
            else [relinked]
        )
        .join(original_feed, "activity_id")
        .select(
            "user_id",
            "activity_type",
            "old_match_id",
            "event_id",
            "effect",
            *ext_id_cols.values(),
        )
    )


def feed_relink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply admin deletes, reload the football tables, and report the outcome for each feed item.

    The feed is built first if it does not exist. An item is 'deleted' along with its match, team or player, 'relinked'
    to the reloaded rows by external id, or 'withdrawn' if a referenced row is missing. Changes also propagate to
    follows and picks, and all seasons are kept. Each stage updates the feed and football tables in one commit, and a
    rerun skips completed stages.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    input_fingerprint = fingerprint_files(
        *map(warehouse.input, ("api_requests", "seasons", "site_pages"))
    )
    stages = StageTracker(warehouse, "feed_relink", input_fingerprint)
    if stages.due("feed"):
        missing_tables = (
            {}
            if BATCH_FEED in warehouse
            else {BATCH_FEED: to_feed_items(build_full_feed(warehouse), warehouse)}
        )
        stages.finish(
            "feed", replace=missing_tables, link={_ORIGINAL_FEED_PATH: [BATCH_FEED]}
        )
    if stages.due("delete"):
        apply_deletes(warehouse)
        stages.finish("delete")
    ingest(warehouse, ALL_BUT_SEASONS)
    return _relink_outcomes(warehouse)
