"""Data quality reports for the rate table: taxability, overlapping periods and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import fill_nulls_with_zero
from levyline.functions.dates import in_date_range
from levyline.functions.money import sum_money
from levyline.operators.ledger import RATE_KEYS, Ledger, join_rates
from levyline.operators.ordering import sort_exceptions
from levyline.operators.periods import merge_periods, count_overlapping_periods
from levyline.sources.scratch import stash

# Default states for the taxability matrix, in column order.
MAIN_STATES = ("CA", "TX", "NY", "FL", "WA")


def taxability_matrix(
    ledger: Ledger, states: Sequence[str] | None = MAIN_STATES
) -> DataFrame:
    """Pivot the open-ended rates into a taxability matrix of categories by states.

    A state is Taxable if any of its jurisdictions is, and null if it has no rate. If `states`
    is None, every state that has an open-ended rate gets a column.
    """
    any_taxable = F.bool_or(tax.is_taxable())
    return (
        ledger.with_state(ledger.tax_rates.where(F.col("effective_to").isNull()))
        .groupBy("tax_category")
        .pivot("state_code", None if states is None else list(states))
        .agg(F.when(any_taxable, "Taxable").when(~any_taxable, "Exempt"))
        .orderBy("tax_category")
    )


def missing_rate_lines(ledger: Ledger) -> DataFrame:
    """Return sales lines with no matching rate, including exempt sales."""
    unrated_lines = ledger.detail.where(F.col("combined_rate").isNull())
    return sort_exceptions(unrated_lines, ["state_code", "txn_date"], "line_id").select(
        "invoice_no", "state_code", "sku", "tax_category", "txn_date"
    )


def rate_period_overlaps(ledger: Ledger) -> DataFrame:
    """Find pairs of overlapping rates and the sales that reports double-count as a result.

    Rates are compared only within a jurisdiction and category, where start dates are unique.
    """
    rates = ledger.tax_rates.where(
        in_date_range("effective_from", "effective_from", "effective_to")
    )

    def select_rates_as(alias: str) -> DataFrame:
        rate = F.struct("effective_from", "rate_id", "effective_to")
        return rates.select(*RATE_KEYS, rate.alias(alias))

    overlaps = (
        select_rates_as("first")
        .join(select_rates_as("second"), RATE_KEYS)
        .where(F.col("first") < F.col("second"))
        .where(
            in_date_range(
                "second.effective_from", "first.effective_from", "first.effective_to"
            )
        )
        .select(
            F.col("first.rate_id").alias("first_rate_id"),
            F.col("second.rate_id").alias("second_rate_id"),
            *RATE_KEYS,
            F.col("second.effective_from").alias("overlap_from"),
            F.least("first.effective_to", "second.effective_to").alias("overlap_to"),
        )
    )
    return _with_affected_sales(ledger, overlaps, "overlap_from", "overlap_to")


def rate_coverage_gaps(ledger: Ledger) -> DataFrame:
    """Find date ranges with no rate after a category's first rate, and the sales they affect."""
    rates = ledger.tax_rates.withColumn(
        "effective_to", F.nullif("effective_to", F.lit(date.max))
    )
    next_start = F.lead("first_day").over(
        Window.partitionBy(*RATE_KEYS).orderBy("first_day")
    )
    gaps = (
        merge_periods(rates, RATE_KEYS, "effective_from", "effective_to")
        .select(
            *RATE_KEYS,
            F.date_add("last_day", 1).alias("gap_from"),
            F.date_sub(next_start, 1).alias("gap_to"),
        )
        .where(F.col("gap_from").isNotNull())
    )
    return _with_affected_sales(ledger, gaps, "gap_from", "gap_to")


def with_rate_count(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `num_rates`, the number of rates in effect for each sale, without duplicating rows."""
    period_counts = count_overlapping_periods(
        rates, RATE_KEYS, "effective_from", "effective_to"
    )
    sales_with_counts = join_rates(
        sales,
        period_counts.withColumnRenamed("num_periods", "num_rates"),
        period=("first_day", "last_day"),
    )
    return sales_with_counts.select(*sales.columns, *fill_nulls_with_zero("num_rates"))


def _with_affected_sales(
    ledger: Ledger, rate_issues: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add the count and total amount of the lines sold during each rate gap or overlap.

    Lines are pre-aggregated by day, so they are read once even if a day is in many date ranges.
    """
    rate_issues = stash(rate_issues, "rate-faults")
    candidate_invoices = join_rates(
        ledger.invoices,
        rate_issues,
        ["jurisdiction_id"],
        (start_col, end_col),
        "left_semi",
    )
    daily_sales = (
        ledger.with_product(
            ledger.invoice_lines.join(candidate_invoices, "transaction_id")
        )
        .groupBy(*RATE_KEYS, "txn_date")
        .agg(F.count("*").alias("lines"), tax.sales_total().alias("sales"))
    )
    return (
        join_rates(daily_sales, rate_issues, period=(start_col, end_col), how="inner")
        .unionByName(
            rate_issues.withColumn("lines", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(*rate_issues.columns)
        .agg(
            F.sum("lines").alias("affected_lines"),
            sum_money("sales").alias("affected_sales"),
        )
    )
