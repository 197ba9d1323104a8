"""Validation of staged inserts against the constraints of the stored tables.

This applies a database's per-insert constraint checks in bulk. Parent tables are validated before
their children, so arrival order matters only when two records have the same key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import all_of, any_of
from levyline.functions.rules import missing_values, values_out_of_range
from levyline.operators.integrity import CHECK, FOREIGN_KEY, NOT_NULL, UNIQUE
from levyline.operators.relational import union_all
from levyline.operators.staging import (
    assign_surrogate_keys,
    parse_records,
    extract_table_rows,
)
from levyline.schema import STAGED_ROWS, STORED_TABLES, Table
from levyline.session import map_concurrently
from levyline.sources.scratch import checkpoint
from levyline.sources.tables import TaxTables

ACCEPTED = "ACCEPTED"
UNREADABLE = "UNREADABLE"


@dataclass(frozen=True)
class ValidationResult:
    """All staged records with their `outcome`, and each table's accepted rows with keys assigned."""

    records: DataFrame
    accepted: dict[str, DataFrame]

    @property
    def rejected(self) -> DataFrame:
        """The rejected records, with their payload and `reason`."""
        return self.records.where(~_is_accepted()).withColumnRenamed(
            "outcome", "reason"
        )

    def appended_to(self, tables: TaxTables) -> dict[str, DataFrame]:
        return {
            name: tables[name].unionByName(rows) for name, rows in self.accepted.items()
        }


def validate_staged_rows(
    tables: TaxTables, pending: Sequence[DataFrame] = ()
) -> ValidationResult:
    """Check that each record parses and meets NOT NULL, CHECK, foreign key and unique constraints.

    A record's outcome is the first check it fails. Foreign keys must reference a stored or accepted
    row. On a key conflict, the stored row is kept, or else the earliest record that passed the
    other checks. Records without a primary key get a surrogate key that no stored row or `pending`
    change references.
    """
    records = parse_records(tables.staged_rows, keep_payload=True)
    validated: dict[str, DataFrame] = {}

    def validate_table(name: str) -> DataFrame:
        table = STORED_TABLES[name]
        column_checked = _check_column_constraints(
            extract_table_rows(records, table, "record_id"), table
        )
        fk_checked = checkpoint(
            _check_foreign_keys(column_checked, table, tables, validated)
        )
        return checkpoint(_check_unique_keys(fk_checked, table, tables[name]))

    sorter = TopologicalSorter(
        {
            name: [p.name for p in table.foreign_keys.values()]
            for name, table in STORED_TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        validated.update(
            zip(ready, map_concurrently(tables.spark, validate_table, ready))
        )
        sorter.done(*ready)

    outcomes = union_all(df.select("record_id", "outcome") for df in validated.values())
    referencing_dfs = [
        *(tables[name] for name, table in STORED_TABLES.items() if table.foreign_keys),
        *pending,
    ]
    new_keys = checkpoint(
        assign_surrogate_keys(tables, records, referencing_dfs).drop("table_name")
    )
    return ValidationResult(
        records=records.join(outcomes, "record_id", "left").select(
            *STAGED_ROWS.columns,
            F.coalesce("outcome", F.lit(UNREADABLE)).alias("outcome"),
        ),
        accepted={
            name: validated[name]
            .where(_is_accepted())
            .join(new_keys, "record_id", "left")
            .withColumn(table.primary_key, F.coalesce(table.primary_key, "assigned_id"))
            .select(*table.columns)
            for name, table in STORED_TABLES.items()
        },
    )


def _check_column_constraints(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn(
        "outcome",
        F.when(any_of(missing_values(table).values()), NOT_NULL)
        .when(any_of(values_out_of_range(table).values()), CHECK)
        .otherwise(ACCEPTED),
    )


def _check_foreign_keys(
    df: DataFrame, table: Table, stored: TaxTables, validated: Mapping[str, DataFrame]
) -> DataFrame:
    for fk_column, parent in table.foreign_keys.items():
        parents = (stored[parent.name], validated[parent.name].where(_is_accepted()))
        keys = union_all(
            parent_df.select(F.col(parent.primary_key).alias(fk_column))
            for parent_df in parents
        )
        df = _reject_unmatched(df, keys, FOREIGN_KEY, [fk_column])
    return df


def _check_unique_keys(df: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    candidates = df.where(_is_accepted())
    for key in table.unique_keys:
        earliest_records = (
            candidates.groupBy(*key)
            .agg(F.min("record_id").alias("record_id"))
            .join(stored, key, "left_anti")
        )
        df = _reject_unmatched(df, earliest_records.select("record_id"), UNIQUE, key)
    return df


def _reject_unmatched(
    df: DataFrame, valid_keys: DataFrame, outcome: str, checked_columns: list[str]
) -> DataFrame:
    """Set `outcome` on accepted rows with non-null `checked_columns` and no `valid_keys` match."""
    should_check = _is_accepted() & all_of(
        F.col(name).isNotNull() for name in checked_columns
    )
    failed = should_check & F.col("passed").isNull()
    return (
        df.join(
            valid_keys.withColumn("passed", F.lit(True)), valid_keys.columns, "left"
        )
        .withColumn("outcome", F.when(failed, outcome).otherwise(F.col("outcome")))
        .drop("passed")
    )


def _is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED
