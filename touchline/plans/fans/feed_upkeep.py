"""Maintain the feeds' referential integrity when matches, teams or players are deleted or replaced.

References are never set to null: either all of an item's references are remapped, or the item moves to
`<feed>_removed` with the reason in `effect`. Retained items keep their id, and therefore their read state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lit

from touchline.operators.cascade import DELETED
from touchline.operators.joins import (
    add_membership_flag,
    prepare_lookup_table,
    translate,
    union_all,
)
from touchline.sources.schemas import TABLES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

BATCH_FEED, LIVE_FEED = FEEDS = ("activity_feed", "live_activity_feed")
REFERENCE_COLUMNS = {
    "league_matches": "related_match_id",
    "teams": "related_team_id",
    "players": "related_player_id",
}

WITHDRAWN = "withdrawn"


class FeedChanges(NamedTuple):
    """Feed writes to include in the same `Warehouse.commit` as the changes to the football tables."""

    replace: dict[str, DataFrame]
    append: dict[str, DataFrame]


def distinct_references(items: DataFrame) -> DataFrame:
    """Return the distinct combinations of match, team and player ids referenced by feed items.

    All users' copies of a news item share one combination, so looking these up avoids joining the feed to each table.
    """
    return items.select(*REFERENCE_COLUMNS.values()).distinct()


def join_references(
    items: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join feed items to `lookup` on the reference columns, using null-safe equality."""
    aliases = {column: f"_{column}" for column in REFERENCE_COLUMNS.values()}
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return items.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _filter_feeds(
    warehouse: Warehouse,
    effect: str,
    split_items: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> FeedChanges:
    """Split each feed into retained and removed items with `split_items`. Feeds unaffected by a delete are skipped."""
    changes = FeedChanges({}, {})
    for feed in filter(warehouse.__contains__, FEEDS):
        columns = warehouse[feed].columns
        retained, removed = (
            items.select(*columns) for items in split_items(warehouse[feed])
        )
        if effect == DELETED:
            removed = materialize(removed)
            if removed.isEmpty():
                continue
        changes.replace[feed] = retained
        changes.append[f"{feed}_removed"] = removed.withColumn("effect", lit(effect))
    return changes


def _any_true(conditions: list[Column]) -> Column:
    return array_contains(array(lit(False), *conditions), True)


def cascade_deletes_to_feed(warehouse: Warehouse, deleted_ids: Tables) -> FeedChanges:
    """Remove feed items that reference deleted rows.

    `deleted_ids` maps each table name to a DataFrame with distinct ids in its first column.
    """
    deleted_by_column = {
        column: deleted_ids[table]
        for table, column in REFERENCE_COLUMNS.items()
        if table in deleted_ids
    }

    def split_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
        references = distinct_references(items)
        for column, ids in deleted_by_column.items():
            references = add_membership_flag(references, column, ids, f"lost_{column}")
        is_orphaned = _any_true([col(f"lost_{column}") for column in deleted_by_column])
        orphaned = prepare_lookup_table(
            references.filter(is_orphaned).select(*REFERENCE_COLUMNS.values())
        )
        return join_references(items, orphaned, "left_anti"), join_references(
            items, orphaned, "left_semi"
        )

    return _filter_feeds(warehouse, DELETED, split_items)


def _remap_references(
    warehouse: Warehouse,
    tables: Tables,
    map_ids: Callable[[DataFrame, DataFrame], DataFrame],
) -> FeedChanges:
    """Remap feed references to the ids in `tables`. `map_ids` maps `old_id` to `new_id`, given the `ext_id` of each."""

    @cache
    def get_id_mapping(table: str) -> DataFrame:
        old_ids, new_ids = (
            df.select(*TABLES[table].key, "ext_id")
            for df in (warehouse.optional(table), tables[table])
        )
        return prepare_lookup_table(
            map_ids(
                old_ids.toDF("old_id", "ext_id"), new_ids.toDF("new_id", "ext_id")
            ).select("old_id", "new_id")
        )

    def split_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
        references = distinct_references(items)
        for table, column in REFERENCE_COLUMNS.items():
            references = translate(
                references, column, get_id_mapping(table), f"new_{column}"
            )
        remapped_columns = {
            column: col(f"new_{column}") for column in REFERENCE_COLUMNS.values()
        }
        is_orphaned = _any_true(
            [
                col(column).isNotNull() & new_id.isNull()
                for column, new_id in remapped_columns.items()
            ]
        )
        resolved = prepare_lookup_table(references.filter(~is_orphaned))
        return join_references(items, resolved).withColumns(
            remapped_columns
        ), join_references(items, resolved, "left_anti")

    return _filter_feeds(warehouse, WITHDRAWN, split_items)


def relink_after_reload(warehouse: Warehouse, reloaded: Tables) -> FeedChanges:
    """Remap feed items to the `reloaded` rows by external id, and withdraw items with an unmatched reference."""
    return _remap_references(
        warehouse, reloaded, lambda old_ids, new_ids: old_ids.join(new_ids, "ext_id")
    )


def relink_after_rebuild(warehouse: Warehouse, rebuilt: Tables) -> FeedChanges:
    """Remap feed items to tables `rebuilt` from the dumps, regardless of what has been published since the dumps.

    A row with an unchanged id and external id maps to itself, so a row without an external id is matched by id alone.
    Any other row maps to the lowest id that newly has its external id, so a row that already shared an external id
    with a deleted row receives none of its items. An item is withdrawn if any of its references cannot be mapped.
    """

    def map_ids(old_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
        replacement_ids = (
            new_ids.subtract(old_ids)
            .groupBy("ext_id")
            .agg(F.min("new_id").alias("new_id"))
        )
        unchanged_ids = old_ids.intersect(new_ids).withColumn("new_id", col("old_id"))
        return unchanged_ids.unionByName(
            old_ids.subtract(new_ids).join(replacement_ids, "ext_id")
        )

    return _remap_references(warehouse, rebuilt, map_ids)


def referenced_ids(warehouse: Warehouse, table: str) -> list[DataFrame]:
    """Return the ids of `table` referenced by feed items, as one DataFrame per feed."""
    feeds = [
        warehouse[feed]
        for feed in FEEDS
        if feed in warehouse and table in REFERENCE_COLUMNS
    ]
    return [
        items.select(col(REFERENCE_COLUMNS[table]).alias(TABLES[table].key[0]))
        for items in feeds
    ]


def next_activity_id(warehouse: Warehouse) -> int:
    """Return the batch feed's highest activity id plus one, counting removed items, or 0 if it has none."""
    feed_tables = [
        warehouse[name]
        for name in (BATCH_FEED, f"{BATCH_FEED}_removed")
        if name in warehouse
    ]
    return (
        (union_all(feed_tables).agg(F.max("activity_id") + 1).first()[0] or 0)
        if feed_tables
        else 0
    )
