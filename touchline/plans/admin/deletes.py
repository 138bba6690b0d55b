"""Cascading deletes for teams, players and matches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from touchline.operators.cascade import cascade, deleted_keys, effects, tables_after
from touchline.operators.joins import (
    add_membership_flag,
    prepare_lookup_table,
    union_all,
)
from touchline.plans.admin.entities import ENTITIES, Entity
from touchline.plans.by_season import by_season
from touchline.plans.fans import feed_upkeep
from touchline.plans.requests import (
    APPLIED,
    FORBIDDEN,
    UNKNOWN_TARGET,
    RequestLedger,
    get_admin_ids,
    route_entity,
    get_route_requests,
    target_id,
    with_permission,
)
from touchline.session import map_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse


def delete_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return delete requests with `entity`, `target_id` and `permitted` columns."""
    routes = [f"delete_{entity.name}" for entity in ENTITIES]
    deletes_df = get_route_requests(
        requests, routes, route_entity().alias("entity"), target_id().alias("target_id")
    )
    return with_permission(deletes_df, get_admin_ids(users))


def validate_deletes(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return delete requests with a `status` from permission and target existence checks."""
    deletes_df = materialize(delete_requests(requests, tables["app_users"]))
    flagged_df = union_all(
        add_membership_flag(
            deletes_df.filter(col("entity") == entity.name),
            "target_id",
            tables[entity.table],
            "known",
        )
        for entity in ENTITIES
    )
    status = (
        when(~col("permitted"), FORBIDDEN)
        .when(~col("known"), UNKNOWN_TARGET)
        .otherwise(APPLIED)
    )
    return flagged_df.withColumn("status", status).drop("permitted", "known")


def targets_by_table(applied_df: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct ids to delete from each table, as input for `cascade`."""

    def get_target_ids(entity: Entity) -> DataFrame:
        return prepare_lookup_table(
            applied_df.filter(col("entity") == entity.name)
            .select("target_id")
            .distinct()
        )

    return dict(
        zip(
            [entity.table for entity in ENTITIES],
            map_concurrently(applied_df.sparkSession, get_target_ids, ENTITIES),
        )
    )


def apply_deletes(warehouse: Warehouse) -> None:
    """Commit unprocessed delete requests together with their cascading effects."""
    ledger = RequestLedger(warehouse, "cascade_delete")
    validated_df = materialize(validate_deletes(ledger.unseen(), warehouse))
    is_applied = col("status") == APPLIED
    affected = cascade(warehouse, targets_by_table(validated_df.filter(is_applied)))
    empty_effects_df = warehouse.spark.createDataFrame(
        [], "table_name string, row_key string, effect string"
    ).limit(0)
    feed_changes = feed_upkeep.cascade_deletes_to_feed(
        warehouse, deleted_keys(affected, feed_upkeep.REFERENCE_COLUMNS)
    )
    ledger.commit(
        validated_df.filter(is_applied),
        validated_df.filter(~is_applied),
        append={
            "cascade_delete_effects": union_all([empty_effects_df, *effects(affected)]),
            **feed_changes.append,
        },
        replace={
            **by_season(warehouse, tables_after(warehouse, affected), arrange=False),
            **feed_changes.replace,
        },
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade admin deletes through all tables in one commit. Return each row that was deleted or set to null.

    Feed items are deleted with their match, team or player, and are recorded in `<feed>_removed`. Unchanged tables are
    not rewritten, nor are unchanged seasons of tables partitioned by season.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    apply_deletes(warehouse)
    return warehouse["cascade_delete_effects"]
