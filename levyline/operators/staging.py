"""Staged inserts: JSON records waiting to be loaded into the stored tables.

A record is parseable if it targets a stored table, its payload is a single JSON object with no
duplicate columns, and every field that maps to a table column is null or matches its type.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import payloads
from levyline.functions.columns import any_of, coalesce_zero
from levyline.functions.money import round_to_cents
from levyline.operators.ordering import RowNumber, sort_with_measures
from levyline.operators.relational import union_all
from levyline.schema import STORED_TABLES, Table
from levyline.sources.scratch import stash
from levyline.sources.tables import TaxTables

Tables = TypeVar("Tables", bound=TaxTables)

FIELDS_WITH_DEFAULTS = [
    (table, field)
    for table in STORED_TABLES.values()
    for field in table.fields
    if field.default is not None
]


def parse_records(
    staged_rows: DataFrame,
    targets: Iterable[Table] = STORED_TABLES.values(),
    keep_payload: bool = False,
) -> DataFrame:
    """Parse payloads into one row per record, with a struct column per table in `targets`.

    For a parseable record, the struct named after its target table holds the typed row and the
    others are null. `omitted` flags which columns with defaults were missing from the payload.
    The result is materialized so each payload is parsed once, however many tables read from it.
    """
    payload = F.col("payload")
    checksummed_cols = {}
    json_field_cols = {}
    typed_cols = {}
    validated_cols = {}
    omitted_flags = []
    for table in targets:
        fields_col = f"{table.name}_members"
        is_target = F.col("target_table") == table.name
        checksummed_cols[fields_col] = F.when(
            is_target, payloads.parse_with_checksum(payload, table)
        )
        json_field_cols[fields_col] = payloads.extract_json_fields(
            F.col(fields_col), payload, table
        )
        typed_cols[table.name] = F.when(
            F.isnotnull(fields_col), payloads.parse_payload_row(payload, table)
        )
        validated_cols[table.name] = payloads.validate_row_types(
            table.name, fields_col, table
        )
        omitted_flags += [
            F.col(fields_col)[field.name].isNull().alias(field.name)
            for field_table, field in FIELDS_WITH_DEFAULTS
            if field_table is table
        ]
    parsed = (
        staged_rows.distinct()
        .withColumns(checksummed_cols)
        .withColumns(json_field_cols)
        .withColumns(typed_cols)
        .withColumns({**validated_cols, "omitted": F.struct(omitted_flags)})
        .drop(*json_field_cols)
    )
    return stash(parsed if keep_payload else parsed.drop("payload"), "staged-records")


def extract_table_rows(
    records: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return the parseable `records` for `table` as typed columns with defaults applied."""
    return records.where(F.col(table.name).isNotNull()).select(
        *extra_columns, f"{table.name}.*"
    )


def append_staged_rows(tables: Tables) -> Tables:
    """Return a copy of the stored tables with all parseable staged records appended."""
    records = parse_records(tables.staged_rows)
    return tables.replace(
        **{
            name: tables[name].unionByName(extract_table_rows(records, table))
            for name, table in STORED_TABLES.items()
        }
    )


def apply_column_defaults(staged_rows: DataFrame) -> DataFrame:
    """Return the final value of every column that has a default, for each parseable record."""
    targets = {table.name: table for table, _ in FIELDS_WITH_DEFAULTS}
    target_rows = staged_rows.where(F.col("target_table").isin(list(targets)))
    records = parse_records(target_rows, targets.values())
    return union_all(
        extract_table_rows(records, table, "record_id", "omitted").select(
            "record_id",
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            round_to_cents(field.name).alias("final_value"),
            F.col("omitted")[field.name].alias("was_defaulted"),
        )
        for table, field in FIELDS_WITH_DEFAULTS
    )


def assign_surrogate_keys(
    tables: TaxTables, records: DataFrame, referencing_dfs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Assign sequential primary keys, in arrival order, to parseable records that lack one.

    Each table's sequence continues from the maximum key in the stored table, the staged records
    and any of `referencing_dfs` that has a column with the same name as the primary key.
    """
    is_parseable = any_of(F.col(name).isNotNull() for name in STORED_TABLES)
    explicit_key = F.coalesce(
        *[f"{name}.{table.primary_key}" for name, table in STORED_TABLES.items()]
    )
    staged_keys = records.where(is_parseable).select(
        "record_id",
        F.col("target_table").alias("table_name"),
        explicit_key.alias("key"),
    )
    existing_keys = [
        df.select(
            F.lit(name).alias("table_name"), F.col(table.primary_key).alias("key")
        )
        for name, table in STORED_TABLES.items()
        for df in (tables[name], *referencing_dfs)
        if table.primary_key in df.columns
    ]
    max_keys = (
        union_all([staged_keys.drop("record_id"), *existing_keys])
        .groupBy("table_name")
        .agg(coalesce_zero(F.max("key")).alias("highest_key"))
    )
    records_without_key = sort_with_measures(
        staged_keys.where(F.col("key").isNull()).drop("key"),
        ["table_name", "record_id"],
        position=RowNumber(within=("table_name",)),
    )
    # Safe to broadcast: there is one maximum key per stored table.
    return records_without_key.join(F.broadcast(max_keys), "table_name").select(
        "record_id",
        "table_name",
        (F.col("highest_key") + F.col("position")).alias("assigned_id"),
    )
