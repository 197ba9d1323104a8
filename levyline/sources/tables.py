"""Read and write folders of Parquet tables.

A table called `name` is stored at `<folder>/<name>.parquet`, as one file or a folder of files.
Jobs read and write the same layout, so the output of one is a valid input to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levyline.schema import TABLES, Table
from levyline.session import map_concurrently
from levyline.sources.files import (
    join_path,
    list_folder,
    read_parquet_column_names,
    qualify_path,
    read_text,
    write_text,
)
from levyline.sources.scratch import generate_scratch_path

OWNER_FILE = "_LEVYLINE"
STATUS_FILE = "_STATUS"
COMPLETE = "complete"


class TaxTables:
    """The tables of `levyline.schema` as DataFrames, each loaded lazily on first access."""

    jurisdictions: DataFrame
    products: DataFrame
    customers: DataFrame
    tax_rates: DataFrame
    exemption_certificates: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    tax_returns: DataFrame
    staged_rows: DataFrame
    billing_feed: DataFrame
    certificate_changes: DataFrame
    rate_notices: DataFrame

    def __init__(
        self, spark: SparkSession, open_table: Callable[[Table], DataFrame]
    ) -> None:
        """`open_table` loads a table from files, a catalog or any other source."""
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the Parquet tables in a folder, reading each with `read_declared`."""
        require_complete(spark, folder)
        return cls(spark, lambda table: read_declared(spark, folder, table))

    def replace(self, **rows: DataFrame) -> Self:
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown_tables := rows.keys() - TABLES.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        return type(self)(
            self.spark,
            lambda table: rows[table.name] if table.name in rows else self[table.name],
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(TABLES[name])
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]


def get_table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(folder, name))


def read_declared(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, applying defaults to missing columns.

    Spark would otherwise read a column that is missing from the files as null.
    """
    df = read_table(spark, folder, table.name, table.struct)
    return apply_defaults(df, table, find_missing_columns(df, table))


def find_missing_columns(rows: DataFrame, table: Table) -> set[str]:
    """Return the columns of `table` missing from the first Parquet input file of `rows`."""
    files = rows._jdf.inputFiles()
    return (
        set(table.columns) - read_parquet_column_names(rows.sparkSession, files[0])
        if files
        else set()
    )


def apply_defaults(
    rows: DataFrame, table: Table, absent_columns: Collection[str]
) -> DataFrame:
    """Fill `absent_columns` with their defaults, or raise if a required column has no default.

    Explicit nulls in other columns are preserved for the integrity checks to report.
    """
    absent_fields = [field for field in table.fields if field.name in absent_columns]
    if missing_required := [
        field.name
        for field in absent_fields
        if field.default is None and not field.optional
    ]:
        raise ValueError(
            f"{table.name} lacks required columns: {', '.join(missing_required)}"
        )
    defaults = {
        field.name: F.lit(field.default).cast(field.type) for field in absent_fields
    }
    return rows.withColumns(defaults) if defaults else rows


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing version, and return the saved copy.

    A table with a declared `sort_key` is sorted by it, so that readers can skip row groups.
    """
    if name in TABLES and TABLES[name].sort_key:
        rows = rows.orderBy(*TABLES[name].sort_key)
    rows.write.mode("overwrite").parquet(
        get_table_path(folder, name), compression="zstd"
    )
    return read_table(rows.sparkSession, folder, name, rows.schema)


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Save several independent tables concurrently with `save_table`."""
    saved_dfs = map_concurrently(
        spark, lambda name: save_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, saved_dfs))


def require_complete(spark: SparkSession, folder: str) -> None:
    if read_text(spark, join_path(folder, STATUS_FILE)) not in (None, COMPLETE):
        raise RuntimeError(
            f"{folder} is only partly written; rerun the job that makes it."
        )


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a folder as incomplete until the context exits successfully.

    An interrupted write leaves a mix of old and new tables, which `TaxTables.open` rejects.
    """
    write_text(spark, join_path(folder, STATUS_FILE), "writing")
    yield
    write_text(spark, join_path(folder, STATUS_FILE), COMPLETE)


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: str
) -> str:
    """Return a job's output folder: `output_dir` if given, otherwise a new scratch path.

    Saving overwrites tables of the same name, so this rejects the input folder and any
    folder that contains something other than previous output of the same kind of `job`.
    """
    if output_dir is None:
        return generate_scratch_path(spark, job)
    if qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError(
            f"The output folder must differ from the input folder {data_dir}."
        )
    if read_text(spark, join_path(output_dir, OWNER_FILE)) != job:
        if set(list_folder(spark, output_dir)) - {OWNER_FILE}:
            raise ValueError(
                f"{output_dir} is neither empty nor an earlier output of this job."
            )
        write_text(spark, join_path(output_dir, OWNER_FILE), job)
    return str(output_dir)
