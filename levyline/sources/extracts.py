"""Load the stored tables from extracts produced by an external system.

Each extract's columns are inspected first so that missing columns get their default values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from levyline.schema import STORED_TABLES, TEXT, Table
from levyline.session import map_concurrently
from levyline.sources.csv_files import (
    has_broken_lines,
    read_csv,
    read_header,
    write_csv,
)
from levyline.sources.tables import TaxTables, apply_defaults, read_declared


def load_tables(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> TaxTables:
    """Load the eight stored tables from `<folder>/<table>.<file_format>` with declared types."""
    readers = {"parquet": read_declared, "csv": _read_csv_extract}
    if file_format not in readers:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(readers)}."
        )

    def load_table(table: Table) -> DataFrame:
        return readers[file_format](spark, folder, table)

    table_dfs = dict(
        zip(STORED_TABLES, map_concurrently(spark, load_table, STORED_TABLES.values()))
    )
    return TaxTables(spark, lambda table: table_dfs[table.name])


def load_for_saving(spark: SparkSession, folder: str, file_format: str) -> TaxTables:
    """Like `load_tables`, but rebalance CSV input so unsplittable files are written in parallel."""
    tables = load_tables(spark, folder, file_format)
    if file_format != "csv":
        return tables
    return tables.replace(
        **{name: tables[name].hint("rebalance") for name in STORED_TABLES}
    )


def write_extracts(tables: TaxTables, folder: str) -> None:
    """Write the eight stored tables as CSV extracts that round-trip through `load_tables`."""
    map_concurrently(
        tables.spark, lambda name: write_csv(tables[name], folder, name), STORED_TABLES
    )


def _read_csv_extract(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a CSV extract, splitting files when safe since database dumps use one file per table."""
    column_types = {field.name: field.type for field in table.fields}
    header = read_header(spark, folder, table.name)
    schema = StructType(
        [StructField(name, column_types.get(name, TEXT)) for name in header.columns]
    )
    nullable_columns = [field.name for field in table.fields if field.optional]
    has_string_columns = any(field.dataType == TEXT for field in schema)
    multiline = has_string_columns and has_broken_lines(spark, folder, table.name)
    df = read_csv(
        spark, folder, table.name, schema, nullable_columns, header.line_end, multiline
    )
    return apply_defaults(df, table, column_types.keys() - header.columns).select(
        *table.columns
    )
