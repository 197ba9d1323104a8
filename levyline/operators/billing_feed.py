"""Merge the billing CDC feed. Each upsert or void event holds a full line and invoice row image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import any_of, coalesce_zero
from levyline.functions.money import sum_money
from levyline.functions.rules import missing_values, values_out_of_range
from levyline.operators import merging
from levyline.operators.ledger import Ledger
from levyline.operators.relational import get_latest_per_key, union_all
from levyline.operators.remittance import PERIOD, period_totals, returns_by_period
from levyline.schema import BILLING_FEED, INVOICE_LINES, INVOICES
from levyline.sources.scratch import checkpoint, stash

VOID = "VOID"

# Sort key for events; greater values are more recent.
EVENT_ORDER = ["posted_at", "event_id"]


def validate_events(feed: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, null for valid events. Foreign keys are not checked."""
    return feed.withColumn(
        "reason",
        F.when(any_of(missing_values(BILLING_FEED).values()), merging.MISSING_VALUE)
        .when(~F.col("change_type").isin(merging.UPSERT, VOID), merging.BAD_TYPE)
        .when(any_of(values_out_of_range(BILLING_FEED).values()), merging.BAD_AMOUNT),
    )


def filter_valid_events(feed: DataFrame) -> DataFrame:
    return merging.usable(validate_events(feed))


def latest_per_line(events: DataFrame) -> DataFrame:
    return get_latest_per_key(events, ["line_id"], EVENT_ORDER)


def merged_lines(ledger: Ledger) -> DataFrame:
    """Return the invoice lines after applying the latest valid event for each line."""
    events = filter_valid_events(ledger.billing_feed).select(
        *EVENT_ORDER, "change_type", *INVOICE_LINES.columns
    )
    return merging.apply_changes(
        ledger.invoice_lines, latest_per_line(events), INVOICE_LINES
    )


def merged_invoices(ledger: Ledger) -> DataFrame:
    """Return the invoices after applying the latest valid upsert for each. None are deleted."""
    events = (
        filter_valid_events(ledger.billing_feed)
        .where(merging.is_upsert())
        .select(*EVENT_ORDER, "change_type", *INVOICES.columns)
    )
    latest_upserts = get_latest_per_key(events, ["transaction_id"], EVENT_ORDER)
    return merging.apply_changes(ledger.invoices, latest_upserts, INVOICES)


def update_period_totals(saved_totals: DataFrame, ledger: Ledger) -> DataFrame:
    """Incrementally update the `period_totals` of the stored tables from the billing feed.

    Only invoices affected by the feed are re-aggregated: their previous totals are subtracted
    and their post-merge totals are added.
    """
    events = filter_valid_events(ledger.billing_feed)
    upserts = events.where(merging.is_upsert())
    superseded_lines = ledger.invoice_lines.join(
        events.select("line_id").distinct(), "line_id", "left_semi"
    )
    affected_ids = stash(
        union_all(
            df.select("transaction_id") for df in (upserts, superseded_lines)
        ).distinct(),
        "touched-invoices",
    )
    before = ledger.replace(
        invoices=checkpoint(
            ledger.invoices.join(affected_ids, "transaction_id", "left_semi")
        ),
        invoice_lines=checkpoint(
            ledger.invoice_lines.join(affected_ids, "transaction_id", "left_semi")
        ),
    )
    after = ledger.replace(
        invoices=merged_invoices(before).drop("origin"),
        invoice_lines=merged_lines(before).drop("origin"),
    )
    retractions = negate_totals(period_totals(before.invoice_totals))
    return net_totals(
        union_all([saved_totals, retractions, period_totals(after.invoice_totals)])
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: -F.col(name) for name in totals.columns if name not in PERIOD}
    )


def net_totals(totals: DataFrame) -> DataFrame:
    """Sum period totals and their adjustments, dropping periods with no remaining lines."""
    return (
        totals.groupBy(*PERIOD)
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("sales").alias("sales"),
            sum_money("tax_collected").alias("tax_collected"),
        )
        .where(F.col("line_count") > 0)
    )


def periods_to_amend(before: DataFrame, after: DataFrame, ledger: Ledger) -> DataFrame:
    """Compare two sets of period totals and flag filed returns whose tax has changed."""

    def select_totals_struct(totals: DataFrame, name: str) -> DataFrame:
        return totals.select(*PERIOD, F.struct("sales", "tax_collected").alias(name))

    tax_before = coalesce_zero("before.tax_collected")
    tax_after = coalesce_zero("after.tax_collected")
    return (
        select_totals_struct(before, "before")
        .join(select_totals_struct(after, "after"), PERIOD, "full")
        .join(returns_by_period(ledger), PERIOD, "left")
        .select(
            *PERIOD,
            coalesce_zero("before.sales").alias("sales_before"),
            tax_before.alias("tax_before"),
            coalesce_zero("after.sales").alias("sales_after"),
            tax_after.alias("tax_after"),
            (F.col("filed_date").isNotNull() & (tax_before != tax_after)).alias(
                "needs_amendment"
            ),
        )
    )
