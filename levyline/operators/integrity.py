"""Bulk checks of the constraints declared in `levyline.schema`.

Data files do not enforce constraints, so they are validated after being written. Every check
returns `table_name`, `rule`, `key_value` and `n_rows`, with no rows for valid data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import any_of
from levyline.functions.rules import missing_values, values_out_of_range
from levyline.operators.relational import broadcast_if_small, join_summary, union_all
from levyline.schema import STORED_TABLES, Table
from levyline.sources.tables import TaxTables

# Constraint types.
NOT_NULL = "NOT_NULL"
CHECK = "CHECK"
FOREIGN_KEY = "FOREIGN_KEY"
UNIQUE = "UNIQUE"

NULL_KEY_PLACEHOLDER = "(none)"


def check_not_null(tables: TaxTables) -> DataFrame:
    """Report nulls in required columns, grouped by column and primary key."""
    return _find_rule_violations(tables, missing_values)


def check_value_rules(tables: TaxTables) -> DataFrame:
    """Report out-of-range values, grouped by column and primary key."""
    return _find_rule_violations(tables, values_out_of_range)


def check_unique_keys(tables: TaxTables) -> DataFrame:
    """Report duplicate primary and alternate keys. Keys containing a null are skipped."""
    return union_all(
        tables[name]
        .dropna(subset=key)
        .groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .select(
            *_build_violation_columns(
                table, F.lit(",".join(key)), F.concat_ws("|", *key)
            )
        )
        for name, table in STORED_TABLES.items()
        for key in table.unique_keys
    )


def check_foreign_keys(tables: TaxTables) -> DataFrame:
    """Report foreign keys with no matching parent row. Rows are counted per key before the join."""
    return union_all(
        _find_orphan_rows(
            tables[name].groupBy(foreign_key).count(),
            foreign_key,
            _select_primary_keys(tables, parent).distinct(),
        ).select(
            *_build_violation_columns(table, F.lit(foreign_key), F.col(foreign_key))
        )
        for name, table in STORED_TABLES.items()
        for foreign_key, parent in table.foreign_keys.items()
    )


def find_all_violations(tables: TaxTables) -> DataFrame:
    """Report violations of all constraints, labeled by `constraint_type`.

    Not-null, value and foreign key constraints are checked in a single pass over each table.
    """
    violation_key = ["table_name", "rule", "key_value"]
    return (
        union_all(
            _find_table_violations(tables, table) for table in STORED_TABLES.values()
        )
        .groupBy(*violation_key, "constraint_type")
        .agg(F.count("*").alias("n_rows"))
        .select(*violation_key, "n_rows", "constraint_type")
        .unionByName(
            check_unique_keys(tables).withColumn("constraint_type", F.lit(UNIQUE))
        )
    )


def _find_table_violations(tables: TaxTables, table: Table) -> DataFrame:
    df, foreign_key_rules = tables[table.name], {}
    for foreign_key, parent in table.foreign_keys.items():
        parent_found = F.col(f"{foreign_key}_found")
        parent_keys = _select_primary_keys(tables, parent).distinct().toDF(foreign_key)
        parent_keys = broadcast_if_small(
            parent_keys.withColumn(f"{foreign_key}_found", F.lit(True))
        )
        df = join_summary(df, parent_keys, [foreign_key], "left")
        foreign_key_rules[foreign_key] = (
            F.col(foreign_key).isNotNull() & parent_found.isNull()
        )
    rules_by_type = {
        NOT_NULL: missing_values(table),
        CHECK: values_out_of_range(table),
        FOREIGN_KEY: foreign_key_rules,
    }
    checks = [
        (constraint_type, *rule)
        for constraint_type, rules in rules_by_type.items()
        for rule in rules.items()
    ]
    failed_rules = F.array(
        *[
            F.when(is_violated, F.lit([constraint_type, rule]))
            for constraint_type, rule, is_violated in checks
        ]
    )
    return (
        df.where(any_of(is_violated for _, _, is_violated in checks))
        .select(
            F.explode(F.array_compact(failed_rules)).alias("broken"),
            _format_key(F.col(table.primary_key)),
        )
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("broken")[0].alias("constraint_type"),
            F.col("broken")[1].alias("rule"),
            "key_value",
        )
    )


def _find_rule_violations(
    tables: TaxTables, get_rules: Callable[[Table], dict[str, Column]]
) -> DataFrame:
    """Check rules in one pass per table. Predicate pushdown lets the scan skip valid row groups."""
    violations = []
    for name, table in STORED_TABLES.items():
        if rules := get_rules(table):
            failed_rules = F.array(
                *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
            )
            violations.append(
                tables[name]
                .where(any_of(rules.values()))
                .select(
                    F.lit(name).alias("table_name"),
                    F.explode(failed_rules).alias("rule"),
                    _format_key(F.col(table.primary_key)),
                )
            )
    return (
        union_all(violations)
        .where(F.col("rule").isNotNull())
        .groupBy("table_name", "rule", "key_value")
        .agg(F.count("*").alias("n_rows"))
    )


def _select_primary_keys(tables: TaxTables, table: Table) -> DataFrame:
    return tables[table.name].select(table.primary_key)


def _find_orphan_rows(
    df: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    return df.where(F.col(foreign_key).isNotNull()).join(
        parent_keys.toDF(foreign_key), foreign_key, "left_anti"
    )


def _build_violation_columns(table: Table, rule: Column, key: Column) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        rule.alias("rule"),
        _format_key(key),
        F.col("count").alias("n_rows"),
    ]


def _format_key(key: Column) -> Column:
    return F.coalesce(key.cast("string"), F.lit(NULL_KEY_PLACEHOLDER)).alias(
        "key_value"
    )
