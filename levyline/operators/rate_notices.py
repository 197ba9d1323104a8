"""Merge rate notices into the effective-dated rate table and restate historical tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import any_of
from levyline.functions.dates import month_label, month_start
from levyline.functions.money import round_to_cents, sum_and_round
from levyline.functions.rules import missing_values, values_out_of_range
from levyline.operators import merging
from levyline.operators.ledger import RATE_KEYS, Ledger, join_rates, compute_subtotals
from levyline.operators.relational import get_latest_per_key, union_all
from levyline.schema import RATE_NOTICES, TAX_RATES
from levyline.sources.scratch import stash


def validate_notices(ledger: Ledger) -> DataFrame:
    """Return the rate notices with a rejection `reason`, which is null for valid notices."""
    reason = (
        F.when(any_of(missing_values(RATE_NOTICES).values()), merging.MISSING_VALUE)
        .when(any_of(values_out_of_range(RATE_NOTICES).values()), merging.BAD_AMOUNT)
        .when(~F.col("jurisdiction_known"), merging.UNKNOWN_JURISDICTION)
    )
    return merging.mark_known_jurisdiction(
        ledger.rate_notices, ledger.jurisdictions
    ).select(*RATE_NOTICES.columns, reason.alias("reason"))


def build_merged_rates(ledger: Ledger) -> DataFrame:
    """Upsert the latest valid notice per rate key and start date, adding each row's `origin`.

    A notice for an existing start date updates that rate. Any other notice inserts a rate that
    applies until the next start date, and end-dates every existing rate in effect on its first day.
    """
    return merging.fill_missing_primary_keys(
        _upsert_rate_notices(ledger), ledger.tax_rates, TAX_RATES
    )


def rate_notice_restatement(ledger: Ledger) -> DataFrame:
    """Compare tax due and unrated line counts per state and month before and after the merge.

    Sales are read once and joined to both versions of the rate table.
    """
    rate_versions = {
        False: ledger.tax_rates,
        True: _upsert_rate_notices(ledger).drop("origin"),
    }
    rates = stash(
        union_all(
            df.withColumn("restated", F.lit(flag)) for flag, df in rate_versions.items()
        ),
        "rate-versions",
    )
    sales = ledger.sold_lines.withColumn(
        "restated", F.explode(F.lit(list(rate_versions)))
    )
    subtotals = compute_subtotals(
        join_rates(sales, rates, [*RATE_KEYS, "restated"]),
        "state_code",
        month_start("txn_date").alias("month"),
        "restated",
        "exemption_applied",
        "is_taxable",
        "combined_rate",
    )
    is_restated = F.col("restated")
    unrated_count = F.when(F.col("combined_rate").isNull(), F.col("lines")).otherwise(0)
    return (
        subtotals.groupBy("state_code", "month")
        .agg(
            sum_and_round(tax.tax_due(), where=~is_restated).alias("due_before"),
            sum_and_round(tax.tax_due(), where=is_restated).alias("due_after"),
            F.sum(F.when(~is_restated, unrated_count)).alias("unrated_before"),
            F.sum(F.when(is_restated, unrated_count)).alias("unrated_after"),
        )
        .select(
            "state_code",
            month_label("month").alias("period"),
            "due_before",
            "due_after",
            round_to_cents(F.col("due_after") - F.col("due_before")).alias(
                "due_change"
            ),
            "unrated_before",
            "unrated_after",
        )
    )


def _upsert_rate_notices(ledger: Ledger) -> DataFrame:
    merge_keys = list(TAX_RATES.second_key)
    rate_values = F.struct("is_taxable", "combined_rate")
    latest_notices = get_latest_per_key(
        merging.usable(validate_notices(ledger)),
        merge_keys,
        ["published_at", "notice_id"],
    ).select(*merge_keys, rate_values.alias("announced"))
    is_new = F.col("rate_id").isNull()
    later_rates_window = (
        Window.partitionBy(*RATE_KEYS)
        .orderBy(F.desc("effective_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.min("effective_from").over(later_rates_window)
    next_new_start = F.min(F.when(is_new, F.col("effective_from"))).over(
        later_rates_window
    )
    superseded_on = F.when(is_new, next_start).otherwise(next_new_start)
    return ledger.tax_rates.join(latest_notices, merge_keys, "full").select(
        "rate_id",
        *RATE_KEYS,
        F.coalesce("announced.is_taxable", "is_taxable").alias("is_taxable"),
        F.coalesce("announced.combined_rate", "combined_rate").alias("combined_rate"),
        "effective_from",
        F.least("effective_to", F.date_sub(superseded_on, 1)).alias("effective_to"),
        F.when(is_new, merging.INSERTED)
        .when(F.col("announced").isNull(), merging.KEPT)
        .otherwise(merging.UPDATED)
        .alias("origin"),
    )
