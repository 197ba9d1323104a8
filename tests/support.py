"""Helpers for collecting query results and comparing them with their SQL definitions."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from levyline.schema import TABLES
from levyline.session import settings_applied
from levyline.sql_definitions import build_sql_definition


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars if one column is requested and as tuples otherwise.

    Decimals become floats and dates become ISO strings, so expected values can be literals.
    """

    def normalize_value(value):
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if hasattr(value, "isoformat") else value

    column_names = columns or df.columns
    rows = [
        tuple(normalize_value(row[name]) for name in column_names)
        for row in df.collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row for exact, order-independent comparison."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def read_saved_table(spark, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, build_sql_definition(query_name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not extra and not missing, (list(extra)[:5], list(missing)[:5])


def assert_matches_sql_definition(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    assert_same_table(result_df.toArrow(), run_sql_definition(data_dir, query_name))


def force_many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as on a cluster."""
    return settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
