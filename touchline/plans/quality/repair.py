"""Clean the dumps into tables that satisfy the application's value rules, natural keys and foreign keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from touchline.functions.rules import VALUE_RULES
from touchline.operators.cascade import NULLED, effects
from touchline.operators.joins import add_membership_flag, union_all
from touchline.plans.admin.catalog import row_counts
from touchline.plans.by_season import by_season
from touchline.plans.fans import feed_upkeep
from touchline.sources.schemas import CASCADE, DATABASE_TABLES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

INVALID = "invalid"
ORPHAN = "orphan"
REPEAT = "repeat"

# Users may resubmit a prediction, so identical ones are not duplicates. For duplicate line-up rows, keep the latest.
_TABLES_ALLOWING_DUPLICATES = {"user_predictions"}
_TABLES_KEEPING_LATEST = {"match_lineups"}


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _stays() -> Column:
    return col("effect").isNull() | (col("effect") == NULLED)


def _violation_conditions(name: str) -> dict[str, Column]:
    """Map each checked column of a `_classify_rows` result to its value rule or foreign key violation condition."""
    fk_columns = [fk.column for fk in DATABASE_TABLES[name].foreign_keys]
    return {
        **{rule.column: rule.broken() for rule in VALUE_RULES.get(name, ())},
        **{
            column: col(column).isNotNull() & ~col(f"_found_{column}")
            for column in fk_columns
        },
    }


def _mark_duplicates(name: str, rows: DataFrame) -> DataFrame:
    key = list(DATABASE_TABLES[name].natural_key)
    row_id = DATABASE_TABLES[name].key[-1]
    if not key or name in _TABLES_ALLOWING_DUPLICATES:
        return rows
    retained_id = F.max(row_id) if name in _TABLES_KEEPING_LATEST else F.min(row_id)
    candidates = rows.filter(_stays()).dropna(subset=key)
    groups = candidates.groupBy(*key).agg(
        retained_id.alias("_keeper"), count("*").alias("_n")
    )
    is_duplicate = _stays() & (col(row_id) != col("_keeper"))
    joined = rows.join(materialize(groups.filter("_n > 1")), key, "left")
    return materialize(
        joined.withColumn("effect", when(is_duplicate, REPEAT).otherwise(col("effect")))
    )


def _classify_rows(name: str, rows: DataFrame, repaired: Tables) -> DataFrame:
    """Tag a dump's unmodified rows with their `effect`, checking foreign keys against the `repaired` parent tables."""
    table = DATABASE_TABLES[name]
    violations = _violation_conditions(name)
    for fk in table.foreign_keys:
        rows = add_membership_flag(
            rows, fk.column, repaired[fk.parent], f"_found_{fk.column}"
        )
    is_invalid = _any_of(
        [
            rule.broken()
            for rule in VALUE_RULES.get(name, ())
            if rule.column in table.required
        ]
    )
    is_orphan = _any_of(
        [violations[fk.column] for fk in table.foreign_keys if fk.on_delete == CASCADE]
    )
    effect = (
        when(is_invalid, INVALID)
        .when(is_orphan, ORPHAN)
        .when(_any_of(list(violations.values())), NULLED)
    )
    return _mark_duplicates(name, materialize(rows.withColumn("effect", effect)))


def _apply_repairs(name: str, classified: DataFrame) -> DataFrame:
    replacements = {}
    for path, is_violation in _violation_conditions(name).items():
        column, _, field = path.partition(".")
        value = when(~is_violation, col(path))
        replacements[column] = (
            replacements.get(column, col(column)).withField(field, value)
            if field
            else value
        )
    return classified.filter(_stays()).withColumns(replacements)


def catalog_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair all ten tables in one commit, parents first. Returns each row that was dropped or had a value nulled.

    A row is dropped as 'invalid' if a required value violates a rule, as 'orphan' if a required parent row is missing,
    or as 'repeat' if it is a duplicate. Other invalid values and references are 'nulled'. The original of each affected
    row is saved in `repair_rejects/<table>`. Feed items that reference rows missing from the repaired tables are moved
    to `<feed>_removed`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    dumps = {name: warehouse.input(name) for name in DATABASE_TABLES}
    repaired, rejects = {}, {}
    for name, dump in dumps.items():
        classified = _classify_rows(name, dump, repaired)
        repaired[name] = _apply_repairs(name, classified).select(*dump.columns)
        rejects[name] = classified.dropna(subset="effect").select(
            *dump.columns, "effect"
        )
    retained_and_dropped = {
        name: union_all([repaired[name], rejects[name].filter(~_stays())])
        for name in dumps
    }
    if sorted(row_counts(retained_and_dropped).collect()) != sorted(
        row_counts(dumps).collect()
    ):
        raise RuntimeError(
            f"kept and dropped rows do not add up; has {data_dir} changed during the repair?"
        )
    feed_changes = feed_upkeep.relink_after_rebuild(warehouse, repaired)
    reject_tables = {f"repair_rejects/{name}": rows for name, rows in rejects.items()}
    updated_tables = by_season(warehouse, repaired, arrange=False)
    warehouse.commit(
        replace={**updated_tables, **reject_tables, **feed_changes.replace},
        append=feed_changes.append,
    )
    return union_all(
        effects({name: warehouse[f"repair_rejects/{name}"] for name in dumps})
    )
