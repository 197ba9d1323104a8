"""Sales and tax aggregations by state, month, category and customer type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.dates import month_label, month_start, quarter_label
from levyline.functions.money import percent, sum_money
from levyline.operators.ledger import Ledger

ALL = "ALL"


def sales_by_state(ledger: Ledger) -> DataFrame:
    """Aggregate invoice count, gross sales, taxable base and tax collected by state.

    The taxable base includes all sales in taxable categories, even exempt ones. Results are
    sorted by gross sales, descending.
    """
    return (
        ledger.detail.groupBy("state_code")
        .agg(
            F.count_distinct("transaction_id").alias("num_invoices"),
            sum_money("line_amount").alias("gross_sales"),
            sum_money("line_amount", where=tax.is_taxable()).alias("taxable_base"),
            sum_money("tax_collected").alias("tax_collected"),
        )
        .orderBy(F.desc("gross_sales"), "state_code")
    )


def monthly_trend(ledger: Ledger) -> DataFrame:
    """Aggregate sales and tax by month, with growth relative to the previous month with sales."""
    monthly_totals = ledger.invoice_totals.groupBy(
        month_start("txn_date").alias("month")
    ).agg(
        sum_money("invoice_amount").alias("sales"),
        sum_money("tax_collected").alias("tax_collected"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    prior_sales = F.lag("sales").over(Window.orderBy("month"))
    return monthly_totals.select(
        month_label("month").alias("period"),
        "sales",
        "tax_collected",
        prior_sales.alias("prior_month_sales"),
        percent(F.col("sales") - prior_sales, prior_sales).alias("mom_growth_pct"),
    ).orderBy("month")


def category_contribution(ledger: Ledger) -> DataFrame:
    """Aggregate sales, sales share and tax collected by product category, highest sales first."""
    category_totals = ledger.detail.groupBy("tax_category").agg(
        sum_money("line_amount").alias("sales"),
        sum_money("tax_collected").alias("tax_collected"),
    )
    # An unpartitioned window is safe here: there is only one row per category.
    total_sales = F.sum("sales").over(Window.partitionBy())
    return category_totals.select(
        "tax_category",
        "sales",
        percent("sales", total_sales).alias("pct_of_sales"),
        "tax_collected",
    ).orderBy(F.desc("sales"), "tax_category")


def exemption_utilization(ledger: Ledger) -> DataFrame:
    """Compute the exempt share of sales by customer type, including unsupported exemptions."""
    return (
        ledger.detail.groupBy("customer_type")
        .agg(
            sum_money("line_amount").alias("total_sales"),
            sum_money("line_amount", where=tax.is_exempt_sale()).alias("exempt_sales"),
        )
        .withColumn("pct_exempt", percent("exempt_sales", "total_sales"))
        .orderBy(F.desc_nulls_last("pct_exempt"), "customer_type")
    )


def dashboard_subtotals(ledger: Ledger) -> DataFrame:
    """Build a cube of invoice count, sales and tax over state, category and quarter.

    Rolled-up dimensions are labeled ALL and flagged in the `grouping_level` bitmask:
    4 for state, 2 for category and 1 for quarter.

    Lines are pre-aggregated to the cube's finest grain. An invoice has one state and one quarter
    but can span categories, so category rollups count it only under its first category to avoid
    double counting.
    """
    dimensions = ["state_code", "tax_category", "quarter"]
    amount_aggs = [
        sum_money(name).alias(name)
        for name in ("sales", "exempt_sales", "tax_collected")
    ]
    category_rank = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy("tax_category")
    )
    pre_aggregated = (
        ledger.detail.withColumn("quarter", F.trunc("txn_date", "quarter"))
        .groupBy("transaction_id", "exemption_applied", *dimensions)
        .agg(
            sum_money("line_amount").alias("sales"),
            sum_money("tax_collected").alias("tax_collected"),
        )
        .withColumns(
            {
                "exempt_sales": F.when(tax.is_exempt_sale(), F.col("sales")),
                "leads": category_rank == 1,
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("invoices"),
            F.count_if("leads").alias("led_invoices"),
            *amount_aggs,
        )
    )

    def replace_on_rollup(
        dimension: str, value: Column, rollup_value: Column | str = ALL
    ) -> Column:
        return F.when(F.grouping(dimension) == 1, rollup_value).otherwise(value)

    output_struct = F.struct(
        F.grouping_id().cast("int").alias("grouping_level"),
        replace_on_rollup("state_code", F.col("state_code")).alias("state_code"),
        replace_on_rollup("tax_category", F.col("tax_category")).alias("tax_category"),
        replace_on_rollup("quarter", quarter_label("quarter")).alias("period"),
        replace_on_rollup(
            "tax_category", F.sum("invoices"), F.sum("led_invoices")
        ).alias("num_invoices"),
        *amount_aggs,
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(output_struct.alias("figures"))
        .select("figures.*")
    )
