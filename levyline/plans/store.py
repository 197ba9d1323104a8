"""Build the persisted tax store and query it with Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions.columns import fill_nulls_with_zero
from levyline.functions.money import round_to_cents, sum_money
from levyline.operators import integrity
from levyline.operators.ledger import Ledger, transaction_detail
from levyline.operators.relational import union_all
from levyline.schema import STORED_TABLES, Table
from levyline.sizing import sized_job, sized_report
from levyline.sources.extracts import load_for_saving
from levyline.sources.tables import (
    TaxTables,
    resolve_output_folder,
    replacing,
    save_table,
    save_tables,
)

# The amount column summed to produce each table's control total.
CONTROL_COLUMNS = {
    "jurisdictions": "nexus_sales_threshold",
    "products": "unit_price",
    "invoice_lines": "tax_collected",
    "tax_returns": "tax_remitted",
}

DETAIL_VIEW = "v_transaction_detail"
# Aliases for the sales tables, used in analysts' SQL queries.
VIEW_ALIASES = {"transactions": "invoices", "transaction_lines": "invoice_lines"}

YEARLY_SALES_BY_CUSTOMER_TYPE = f"""
    SELECT state_code, customer_type, year(txn_date) AS yr,
           count(*) AS detail_rows,
           count(DISTINCT customer_id) AS num_customers,
           CAST(sum(line_amount) AS DECIMAL(18, 2)) AS sales,
           CAST(sum(tax_collected) AS DECIMAL(18, 2)) AS tax_collected
    FROM {DETAIL_VIEW}
    GROUP BY ALL
"""


@sized_job
def build_tax_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the eight tables from extracts, save them unchanged and validate their constraints.

    Invalid rows are kept and listed in the `flagged_rows` table. Returns control totals per table,
    where the `flagged_rows` column counts rows that violate a check or foreign key constraint.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "store")
    extracts = load_for_saving(spark, data_dir, file_format)
    with replacing(spark, folder):
        store = _save_stored_tables(extracts, folder)
        violations_df = save_table(
            integrity.find_all_violations(store), folder, "flagged_rows"
        )
    flagged_counts_df = (
        violations_df.where(
            F.col("constraint_type").isin(integrity.CHECK, integrity.FOREIGN_KEY)
        )
        .groupBy("table_name")
        .agg(F.count_distinct("key_value").alias("flagged_rows"))
    )
    return (
        union_all(
            store[name].agg(*build_control_totals(table))
            for name, table in STORED_TABLES.items()
        )
        .join(flagged_counts_df, "table_name", "left")
        .select(
            "table_name",
            "row_count",
            "min_key",
            "max_key",
            "null_cells",
            *fill_nulls_with_zero("flagged_rows"),
            "control_total",
        )
    )


def save_store(tables: TaxTables, folder: str) -> Ledger:
    """Save the eight stored tables, overwriting any existing store, and reopen them."""
    with replacing(tables.spark, folder):
        _save_stored_tables(tables, folder)
    return Ledger.open(tables.spark, folder)


def register_views(ledger: Ledger) -> None:
    """Register the stored tables and the transaction detail as temporary views."""
    for view_name, table_name in (
        {name: name for name in STORED_TABLES} | VIEW_ALIASES
    ).items():
        ledger[table_name].createOrReplaceTempView(view_name)
    transaction_detail(ledger).createOrReplaceTempView(DETAIL_VIEW)


def query_store(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against a saved store's tables and transaction detail view."""
    register_views(Ledger.open(spark, data_dir))
    return spark.sql(statement)


@sized_report
def sql_over_saved_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = YEARLY_SALES_BY_CUSTOMER_TYPE,
) -> DataFrame:
    """Save the tables as a store, reopen it and run a SQL statement against it.

    The default statement aggregates sales by state, customer type and year.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "store")
    save_store(TaxTables.open(spark, data_dir), folder)
    return query_store(spark, folder, statement)


def build_control_totals(table: Table) -> list[Column]:
    """Build the aggregate expressions used to reconcile two copies of a table."""
    control_column = CONTROL_COLUMNS.get(table.name)
    return [
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(table.primary_key).alias("min_key"),
        F.max(table.primary_key).alias("max_key"),
        sum(F.count("*") - F.count(name) for name in table.columns).alias("null_cells"),
        (
            sum_money(control_column) if control_column else round_to_cents(F.lit(None))
        ).alias("control_total"),
    ]


def _save_stored_tables(tables: TaxTables, folder: str) -> TaxTables:
    saved_tables = save_tables(
        tables.spark, {name: tables[name] for name in STORED_TABLES}, folder
    )
    return tables.replace(**saved_tables)
