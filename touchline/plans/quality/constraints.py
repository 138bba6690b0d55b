"""Checks for database constraints that file storage does not enforce. Violations are reported, never raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.rules import VALUE_RULES, Rule
from touchline.operators.joins import union_all
from touchline.sources.schemas import DATABASE_TABLES, TABLES, ForeignKey
from touchline.sources.warehouse import Warehouse


def _with_table_name(name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(name).alias("table_name"), "*")


def find_violations(rows: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with `row_id`, `column_name` and `rule`."""

    def evaluate_rule(rule: Rule) -> Column:
        return struct(
            lit(rule.column.rpartition(".")[2]).alias("column_name"),
            lit(rule.kind).alias("rule"),
            rule.broken().alias("broken"),
        )

    rule_results = inline(array(*map(evaluate_rule, rules)))
    return (
        rows.select(col(key).alias("row_id"), rule_results)
        .filter("broken")
        .drop("broken")
    )


def count_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate `key` values. Keys containing a null are counted separately."""
    row_count = col("count")
    key_not_null = expr(" and ".join(f"{column} is not null" for column in key))
    metrics = {
        "n_rows": F.sum(row_count),
        "n_null_key": F.sum(when(~key_not_null, row_count)),
        "n_repeated_keys": count_if(key_not_null & (row_count > 1)),
        "n_surplus_rows": F.sum(when(key_not_null, row_count - 1)),
        "max_copies": F.max(when(key_not_null, row_count)),
    }
    return (
        rows.groupBy(*key)
        .count()
        .agg(*[zeroifnull(metric).alias(name) for name, metric in metrics.items()])
    )


def value_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of all length, range, pattern and enumeration rule violations in the stored tables."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    violations = union_all(
        _with_table_name(
            name, find_violations(warehouse[name], TABLES[name].key[0], rules)
        )
        for name, rules in VALUE_RULES.items()
    )
    warehouse.commit(replace={"value_violations": violations})
    return warehouse["value_violations"]


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each table."""
    tables = Warehouse(spark, data_dir)
    keys = {
        name: table.natural_key for name, table in TABLES.items() if table.natural_key
    }
    return union_all(
        _with_table_name(name, count_duplicate_keys(tables[name], key))
        for name, key in keys.items()
    )


def key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in each database table's primary key and unique name columns, which other jobs rely on."""
    tables = Warehouse(spark, data_dir)
    return union_all(
        _with_table_name(
            name,
            count_duplicate_keys(tables[name], key).select(
                lit(", ".join(key)).alias("key_columns"), "*"
            ),
        )
        for name, table in DATABASE_TABLES.items()
        for key in (table.key, *[(column,) for column in table.unique_names])
        if set(key) <= set(table.required)
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column, and report whether the column is required, has a default or is optional."""
    tables = Warehouse(spark, data_dir)

    def count_column_nulls(name: str, column: str) -> Column:
        table = DATABASE_TABLES[name]
        policy = (
            "required"
            if column in table.required
            else "defaulted" if column in table.defaults else "optional"
        )
        return struct(
            lit(column).alias("column_name"),
            lit(policy).alias("null_policy"),
            count("*").alias("n_rows"),
            (count("*") - count(column)).alias("n_null"),
        )

    def count_table_nulls(name: str) -> DataFrame:
        rows = tables[name]
        counts = rows.agg(
            array(*[count_column_nulls(name, column) for column in rows.columns]).alias(
                "columns"
            )
        )
        return _with_table_name(name, counts.select(inline("columns")))

    return union_all(map(count_table_nulls, DATABASE_TABLES))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row, and count the orphaned rows for each.

    Every table is scanned once and its ids are aggregated before the join, so a hot key is looked up only once.
    """
    tables = Warehouse(spark, data_dir)
    foreign_keys = {
        name: table.foreign_keys
        for name, table in DATABASE_TABLES.items()
        if table.foreign_keys
    }
    relationships = [
        (name, fk.column, fk.parent)
        for name in foreign_keys
        for fk in foreign_keys[name]
    ]

    def reference_struct(name: str, fk: ForeignKey) -> Column:
        fk_index = relationships.index((name, fk.column, fk.parent))
        return struct(
            lit(fk_index).alias("link_no"), col(fk.column).alias("missing_id")
        )

    references = union_all(
        tables[name].select(
            inline(array(*[reference_struct(name, fk) for fk in foreign_keys[name]]))
        )
        for name in foreign_keys
    )
    parent_keys = union_all(
        tables[parent].select(
            lit(parent).alias("parent"), col(TABLES[parent].key[0]).alias("missing_id")
        )
        for parent in sorted({parent for _, _, parent in relationships})
    )
    labels = zip(("table_name", "column_name", "parent"), zip(*relationships))
    return (
        references.filter(col("missing_id").isNotNull())
        .groupBy("link_no", "missing_id")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {label: get(lit(list(values)), "link_no") for label, values in labels}
        )
        .join(parent_keys, ["parent", "missing_id"], "left_anti")
        .select("table_name", "column_name", "missing_id", "n_rows")
    )
