"""Key-based table operations: deduplication, upserts, partial updates and id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, max_by, min_by, struct, when

from touchline.operators.ordering import Order, add_row_number
from touchline.sources.warehouse import conform_to_schema

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, taking `first` columns from its first row by `order` and `last` columns from its last.

    Nulls in the selected row are preserved. Partial aggregation reduces skewed keys before the shuffle.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    return df.groupBy(*keys).agg(
        *[min_by(column, sort_key).alias(column) for column in first],
        *[max_by(column, sort_key).alias(column) for column in last],
    )


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `source` rows whose key is not in `target`, conformed to the target schema."""
    return conform_to_schema(
        source.join(target.select(*keys).distinct(), list(keys), "left_anti"),
        target.schema,
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert `source`, which must have one row per key, into `target`, recording each row's outcome in `merge_action`.

    Matched rows have only `update_cols` overwritten, including with nulls. Null keys never match. Uses two joins
    instead of a full outer join, which Spark can neither broadcast nor split when null or duplicate target keys cause
    skew.
    """
    updates_df = source.select(*keys, struct(*update_cols).alias("_change"))
    is_matched = col("_change").isNotNull()
    values = {
        column: when(is_matched, col("_change")[column]).otherwise(col(column))
        for column in update_cols
    }
    existing_df = (
        target.join(updates_df, list(keys), "left")
        .withColumns(
            {**values, "merge_action": when(is_matched, UPDATED).otherwise(KEPT)}
        )
        .select(*target.columns, "merge_action")
    )
    return existing_df.unionByName(
        new_rows(target, source, keys).withColumn("merge_action", lit(INSERTED))
    )


def assign_new_ids(
    df: DataFrame, target: DataFrame, id_column: str, order: Order
) -> DataFrame:
    """Assign deterministic, sequential ids by `order`, starting after the maximum id in `target`."""
    max_id = target.agg(F.max(id_column)).first()[0]
    return add_row_number(df, order, id_column, start=(max_id or 0) + 1)


def finalise_upsert(
    merged_df: DataFrame, target: DataFrame, id_column: str, order: Order
) -> DataFrame:
    """Prepare an `upsert` result for writing by assigning ids to inserted rows and dropping `merge_action`."""
    is_inserted = col("merge_action") == INSERTED
    inserted_df = assign_new_ids(
        merged_df.filter(is_inserted), target, id_column, order
    )
    return merged_df.filter(~is_inserted).unionByName(inserted_df).drop("merge_action")


def apply_partial_updates(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Apply partial updates in `order`. Each update sets the fields listed in its `sent_fields`, even to null.

    Only the latest value sent for each field matters, so the updates are aggregated instead of replayed.
    """
    latest_updates_df = updates.groupBy(key).agg(
        *[
            F.max(
                when(array_contains("sent_fields", field), struct(*order, field))
            ).alias(f"_{field}")
            for field in fields
        ]
    )
    values = {
        field: when(col(f"_{field}").isNotNull(), col(f"_{field}")[field]).otherwise(
            col(field)
        )
        for field in fields
    }
    return (
        target.join(latest_updates_df, key, "left")
        .withColumns(values)
        .select(*target.columns)
    )
