"""Diagnose incorrect tax charges: stale rates, wrong-state sourcing and misconfigured rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import coalesce_zero
from levyline.functions.dates import in_date_range, month_label, month_start
from levyline.functions.money import CENT, round_to_cents, ratio, sum_money
from levyline.operators.ledger import RATE_KEYS, Ledger
from levyline.operators.ordering import sort_exceptions
from levyline.operators.relational import broadcast_if_small
from levyline.sources.scratch import stash


def rate_change_impact(
    ledger: Ledger, state_code: str = "CA", tax_category: str = "TPP"
) -> DataFrame:
    """Compute the shortfall at the effective rate per non-exempt line of one state and category.

    The rate is applied even if its row marks the category as non-taxable.
    """
    in_scope = (F.col("state_code") == state_code) & (
        F.col("tax_category") == tax_category
    )
    lines = ledger.detail.where(in_scope & tax.is_non_exempt_sale())
    return sort_exceptions(lines, ["txn_date"], "line_id").select(
        "invoice_no",
        "state_code",
        "txn_date",
        "tax_category",
        "line_amount",
        F.col("combined_rate").alias("rate_in_effect"),
        round_to_cents(tax.statutory_tax()).alias("expected_tax"),
        "tax_collected",
        round_to_cents(tax.statutory_tax() - F.col("tax_collected")).alias("shortfall"),
    )


def superseded_rate_lines(ledger: Ledger) -> DataFrame:
    """Return lines that were charged at the previous rate after a new one had taken effect."""
    history_window = Window.partitionBy(*RATE_KEYS).orderBy("effective_from", "rate_id")
    previous_rates = ledger.tax_rates.select(
        "rate_id",
        F.lag("rate_id").over(history_window).alias("previous_rate_id"),
        F.lag("is_taxable").over(history_window).alias("was_taxable"),
        F.lag("combined_rate").over(history_window).alias("previous_rate"),
    ).where(F.col("previous_rate_id").isNotNull())
    return (
        ledger.detail.where(tax.is_non_exempt_sale())
        .join(broadcast_if_small(previous_rates), "rate_id")
        .where(
            F.col("tax_collected")
            == tax.tax_at_rate("line_amount", "was_taxable", "previous_rate")
        )
        .where(F.col("tax_collected") != tax.expected_tax())
        .select(
            "line_id",
            "rate_id",
            "previous_rate_id",
            "invoice_no",
            "state_code",
            F.datediff("txn_date", "effective_from").alias("days_since_change"),
            tax.expected_tax().alias("expected_tax"),
            "tax_collected",
            tax.billing_error().alias("shortfall"),
        )
    )


def home_state_sourcing_errors(ledger: Ledger) -> DataFrame:
    """Summarize interstate sales wrongly taxed at the customer's home-state rate, by state pair."""
    statewide = ledger.jurisdictions.where(F.col("locality").isNull())
    home_rates = ledger.tax_rates.join(statewide, "jurisdiction_id")
    line_details = F.struct("tax_category", "txn_date", "line_amount", "tax_collected")
    state_keys = ["home_state", "ship_state"]
    # Correctly taxed lines aggregate to one row per state pair. The rest are semi-joined to the
    # home rates, so Spark can split partitions skewed by one home state and category.
    interstate_sales = stash(
        ledger.detail.where(tax.is_non_exempt_sale() & F.col("rate_id").isNotNull())
        .where(F.col("home_state") != F.col("state_code"))
        .withColumnRenamed("state_code", "ship_state")
        .groupBy(
            *state_keys, F.when(tax.billing_error() != 0, line_details).alias("wrong")
        )
        .agg(
            F.count("*").alias("lines"), sum_money(tax.billing_error()).alias("error")
        ),
        "interstate-sales",
    )
    matches_home_rate = (
        (F.col("state_code") == F.col("home_state"))
        & (F.col("tax_category") == F.col("wrong.tax_category"))
        & in_date_range("wrong.txn_date", "effective_from", "effective_to")
        & (
            tax.tax_at_rate("wrong.line_amount", "is_taxable", "combined_rate")
            == F.col("wrong.tax_collected")
        )
    )
    missourced = interstate_sales.join(
        broadcast_if_small(home_rates), matches_home_rate, "left_semi"
    )
    return (
        missourced.select(*state_keys, F.col("lines").alias("missourced"), "error")
        .unionByName(
            interstate_sales.select(*state_keys, "lines"), allowMissingColumns=True
        )
        .groupBy(*state_keys)
        .agg(
            F.sum("lines").alias("interstate_rows"),
            coalesce_zero(F.sum("missourced")).alias("missourced_rows"),
            sum_money("error").alias("net_shortfall"),
        )
    )


def systemic_rate_errors(
    ledger: Ledger, min_wrong_rows: int = 3, min_wrong_share: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find jurisdiction, category and month groups whose error counts suggest a misconfigured rate.

    A line is wrong if its tax is off by more than a cent. `usual_wrong_rate` is the rate most
    often charged on those lines, with ties broken by the lowest rate.
    """
    group_keys = [*RATE_KEYS, "month"]
    exceeds_tolerance = F.abs("variance") > F.lit(CENT)
    by_charged_rate = (
        ledger.detail.where(tax.is_chargeable())
        .withColumns(
            {"month": month_start("txn_date"), "variance": tax.billing_error()}
        )
        .groupBy(
            *group_keys,
            exceeds_tolerance.alias("wrong"),
            F.when(exceeds_tolerance, ratio("tax_collected", "line_amount", 3)).alias(
                "charged_rate"
            ),
        )
        .agg(F.count("*").alias("lines"), sum_money("variance").alias("variance"))
    )
    frequency_sort_key = F.when(
        F.col("charged_rate").isNotNull(), F.struct(-F.col("lines"), "charged_rate")
    )
    return (
        by_charged_rate.withColumn("period", month_label("month"))
        .groupBy(*RATE_KEYS, "period")
        .agg(
            F.sum("lines").alias("chargeable_rows"),
            F.sum(F.when(F.col("wrong"), F.col("lines")).otherwise(0)).alias(
                "wrong_rows"
            ),
            sum_money("variance").alias("net_variance"),
            F.min(frequency_sort_key)["charged_rate"].alias("usual_wrong_rate"),
        )
        .where(F.col("wrong_rows") >= min_wrong_rows)
        .where(F.col("wrong_rows") >= F.col("chargeable_rows") * F.lit(min_wrong_share))
    )
