"""Export a self-contained CSV audit package per state, containing only that state's records."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions.columns import coalesce_zero, fill_nulls_with_zero
from levyline.operators.relational import broadcast_if_small, union_all
from levyline.plans.store import CONTROL_COLUMNS, build_control_totals
from levyline.schema import STORED_TABLES
from levyline.sizing import sized_job
from levyline.sources.csv_files import (
    LINE_END,
    csv_line,
    csv_path,
    read_csv,
    write_csv_sets,
)
from levyline.sources.files import join_path, write_text
from levyline.sources.scratch import COMPACT_PARQUET_OPTIONS, scratch_scope, stash
from levyline.sources.tables import (
    TaxTables,
    create_empty_table,
    resolve_output_folder,
    replacing,
    save_table,
)

PACKAGES = "packages"
MANIFEST = "manifest"

MAX_FOLDER_NAME_LENGTH = 100


@sized_job
def state_audit_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Write one package of eight CSV datasets per state and return the combined manifest.

    A package contains the state's jurisdictions, their child rows, and the products and customers
    those rows reference. Its `manifest.csv` lists each dataset's row count, key range and control
    total, computed by reading the files back. Packages can be loaded with `load_csv_extracts`.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "state-packages")
    tables = TaxTables.open(spark, data_dir)
    states = sorted(
        code
        for (code,) in tables.jurisdictions.select("state_code").distinct().collect()
    )
    package_names = [build_package_name(state) for state in states]
    with replacing(spark, folder), scratch_scope():
        write_csv_sets(
            _assign_rows_to_packages(tables, states),
            join_path(folder, PACKAGES),
            package_names,
            rows_per_file,
        )
        manifest_df = save_table(
            _build_manifest(spark, join_path(folder, PACKAGES), states),
            folder,
            MANIFEST,
        )
        manifest_rows = sorted(manifest_df.collect())
        for state, package_name in zip(states, package_names):
            records = [
                manifest_df.columns,
                *(row for row in manifest_rows if row.state_code == state),
            ]
            csv_text = "".join(csv_line(record) + LINE_END for record in records)
            write_text(
                spark,
                csv_path(join_path(folder, PACKAGES, package_name), MANIFEST),
                csv_text,
            )
    return manifest_df


def build_package_name(state_code: str) -> str:
    """Return a folder name unique to the state code, even on case-insensitive file systems."""
    encoded = re.sub("[^A-Z0-9]", lambda match: f"_{ord(match[0]):X}_", state_code)
    if len(encoded) > MAX_FOLDER_NAME_LENGTH:
        encoded = "-" + sha256(state_code.encode()).hexdigest()
    return f"state-{encoded}"


def _assign_rows_to_packages(
    tables: TaxTables, states: list[str]
) -> dict[str, DataFrame]:
    """Return each table's rows per state, with the state's index in a leading `package` column."""
    state_index = (
        F.array_position(F.lit(states).cast("array<string>"), F.col("state_code")) - 1
    )
    jurisdiction_packages_df = broadcast_if_small(
        tables.jurisdictions.select("jurisdiction_id", state_index.alias("package"))
    )
    table_dfs = {
        name: tables[name].join(jurisdiction_packages_df, "jurisdiction_id")
        for name, table in STORED_TABLES.items()
        if "jurisdiction_id" in table.columns
    }
    invoice_packages_df = table_dfs["invoices"].select("transaction_id", "package")
    lines_df = tables.invoice_lines.join(invoice_packages_df, "transaction_id")
    table_dfs["invoice_lines"] = stash(
        lines_df, "state-lines", **COMPACT_PARQUET_OPTIONS
    )
    for name, child_tables in (
        ("products", ["invoice_lines"]),
        ("customers", ["invoices", "exemption_certificates"]),
    ):
        join_key = STORED_TABLES[name].primary_key
        referenced_keys_df = union_all(
            table_dfs[child].select(join_key, "package") for child in child_tables
        ).distinct()
        table_dfs[name] = tables[name].join(referenced_keys_df, join_key)
    return {
        name: table_dfs[name].select("package", *table.columns)
        for name, table in STORED_TABLES.items()
    }


def _build_manifest(spark: SparkSession, folder: str, states: list[str]) -> DataFrame:
    def compute_package_totals(name: str) -> DataFrame:
        table = STORED_TABLES[name]
        if states:
            df = read_csv(spark, join_path(folder, "state-*"), name, table.struct)
        else:
            df = create_empty_table(spark, table.struct)
        package_name = F.element_at(F.split(F.input_file_name(), "/"), -3)
        return (
            df.withColumn("package", package_name)
            .groupBy("package")
            .agg(*build_control_totals(table))
        )

    column_values = {
        "state_code": states,
        "package": [build_package_name(state) for state in states],
    }
    array_columns = [
        F.lit(values).cast("array<string>").alias(name)
        for name, values in column_values.items()
    ]
    has_control_total = F.col("table_name").isin(list(CONTROL_COLUMNS))
    return (
        spark.range(1)
        .select(F.inline(F.arrays_zip(*array_columns)))
        .withColumn("table_name", F.explode(F.lit(list(STORED_TABLES))))
        .join(
            union_all(map(compute_package_totals, STORED_TABLES)),
            ["package", "table_name"],
            "left",
        )
        .select(
            "state_code",
            "table_name",
            *fill_nulls_with_zero("row_count"),
            "min_key",
            "max_key",
            F.when(has_control_total, coalesce_zero("control_total")).alias(
                "control_total"
            ),
        )
    )
