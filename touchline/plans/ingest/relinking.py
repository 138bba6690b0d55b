"""Remap fans' follows and predictions to the new IDs of reloaded teams and players.

Old and reloaded rows are matched on external ID only, because names are not reliable identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from touchline.operators.cascade import DELETED, NULLED
from touchline.operators.joins import prepare_lookup_table, union_all
from touchline.plans.fans.follows import (
    TARGET_KEY,
    to_follow_table,
    deduplicate_follows,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

RELINKED = "relinked"
TARGET_TABLES = {"team": "teams", "player": "players"}

_NAME_COLUMNS = {"team": "team_name", "player": "full_name"}


def _build_id_mapping(kind: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Map each old `target_id` to its `new_id`, omitting those whose external ID was not reloaded."""
    new_ids = new_df.select("ext_id", col(f"{kind}_id").alias("new_id"))
    return old_df.join(new_ids, "ext_id").select(
        lit(kind).alias("target_type"), col(f"{kind}_id").alias("target_id"), "new_id"
    )


def _get_prediction_references(kind: str, predictions: DataFrame) -> DataFrame:
    target_columns = [
        lit(kind).alias("target_type"),
        col(f"predicted_{kind}_id").alias("target_id"),
    ]
    return predictions.select("user_id", "prediction_id", *target_columns).dropna(
        subset="target_id"
    )


def _relink_follows(references: DataFrame) -> DataFrame:
    follows = references.filter(
        "prediction_id is null and new_id is not null"
    ).withColumn("target_id", col("new_id"))
    return to_follow_table(
        follows.groupBy("user_id", *TARGET_KEY).agg(
            F.min("followed_at").alias("followed_at")
        )
    )


def _relink_predictions(predictions: DataFrame, references: DataFrame) -> DataFrame:
    columns = {kind: f"predicted_{kind}_id" for kind in TARGET_TABLES}
    new_ids = [
        F.max(when(col("target_type") == kind, col("new_id"))).alias(columns[kind])
        for kind in columns
    ]
    remapped = (
        references.dropna(subset="prediction_id").groupBy("prediction_id").agg(*new_ids)
    )
    return (
        predictions.drop(*columns.values())
        .join(remapped, "prediction_id", "left")
        .select(*predictions.columns)
    )


def _build_report(references: DataFrame, reloaded: Tables) -> DataFrame:
    targets = union_all(
        reloaded[table]
        .select(lit(kind), f"{kind}_id", "ext_id", _NAME_COLUMNS[kind])
        .toDF("target_type", "new_id", "ext_id", "target_name")
        for kind, table in TARGET_TABLES.items()
    )
    orphan_effect = when(col("prediction_id").isNull(), DELETED).otherwise(NULLED)
    relinked = references.join(targets, ["target_type", "new_id"]).withColumn(
        "effect", lit(RELINKED)
    )
    return union_all(
        [
            relinked,
            references.filter("new_id is null").withColumn("effect", orphan_effect),
        ]
    ).selectExpr(
        "user_id",
        "prediction_id",
        "target_type",
        "target_id as old_target_id",
        "effect",
        "ext_id",
        "target_name",
    )


def relink_tables(warehouse: Warehouse, reloaded: Tables) -> Tables:
    """Return the follows and predictions tables with their IDs remapped to the `reloaded` teams and players.

    Also returns `fan_references` (the outcome for each reference) and `fan_references_rejects` (orphaned references).
    Tables missing from the warehouse are treated as empty.
    """
    read_table = warehouse.optional
    predictions = read_table("user_predictions")
    id_map = union_all(
        _build_id_mapping(kind, read_table(name), reloaded[name])
        for kind, name in TARGET_TABLES.items()
    )
    old_refs = union_all(
        [
            deduplicate_follows(read_table("user_follows")),
            *[_get_prediction_references(kind, predictions) for kind in TARGET_TABLES],
        ]
    )
    references = materialize(
        old_refs.join(prepare_lookup_table(id_map), TARGET_KEY, "left")
    )
    report = _build_report(references, reloaded)
    return {
        "user_follows": _relink_follows(references),
        "user_predictions": _relink_predictions(predictions, references),
        "fan_references": report,
        "fan_references_rejects": report.filter(col("effect") != RELINKED).drop(
            "ext_id", "target_name"
        ),
    }
