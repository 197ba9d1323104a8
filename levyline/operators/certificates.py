"""Reports on expired certificates, upcoming expirations and coverage gaps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import fill_nulls_with_zero
from levyline.functions.dates import in_date_range, in_trailing_year
from levyline.functions.money import sum_money
from levyline.operators.coverage import HOLDER_KEY, filter_uncovered
from levyline.operators.ledger import Ledger
from levyline.operators.ordering import rank_descending
from levyline.operators.relational import join_summary

RENEWAL_HORIZON_DAYS = 180


def expiring_certificates(
    ledger: Ledger, as_of: date, horizon_days: int = RENEWAL_HORIZON_DAYS
) -> DataFrame:
    """Return certificates expiring within `horizon_days`, renewed or not, soonest first."""
    return (
        _get_expiring_certificates(ledger, as_of, horizon_days)
        .select(
            "customer_name",
            "state_code",
            "exemption_type",
            "certificate_no",
            "expiry_date",
            "days_to_expiry",
        )
        .orderBy("days_to_expiry", "certificate_no")
    )


def expired_certificate_usage(ledger: Ledger, as_of: date) -> DataFrame:
    """Return expired certificates, renewed or not, flagging later exempt sales to the holder."""
    last_sales = (
        ledger.invoices.where(tax.is_exempt_sale())
        .groupBy(*HOLDER_KEY)
        .agg(F.max("txn_date").alias("last_exempt_sale"))
    )
    expired = _enrich_certificates(ledger).where(F.col("expiry_date") < F.lit(as_of))
    used_after_expiry = F.when(
        F.col("last_exempt_sale") > F.col("expiry_date"), 1
    ).otherwise(0)
    return (
        join_summary(expired, last_sales, HOLDER_KEY, "left")
        .select(
            "customer_name",
            "state_code",
            "certificate_no",
            "expiry_date",
            used_after_expiry.alias("used_after_expiry"),
        )
        .orderBy("expiry_date", "certificate_no")
    )


def renewal_priority_worklist(
    ledger: Ledger, as_of: date, horizon_days: int = RENEWAL_HORIZON_DAYS
) -> DataFrame:
    """Rank expiring, unrenewed certificates by the holder's trailing-year exempt sales."""
    unrenewed = filter_uncovered(
        _get_expiring_certificates(ledger, as_of, horizon_days),
        ledger.cover_spans,
        F.date_add("expiry_date", 1),
    )
    recent_sales = (
        ledger.invoice_totals.where(
            tax.is_exempt_sale() & in_trailing_year("txn_date", as_of)
        )
        .groupBy(*HOLDER_KEY)
        .agg(sum_money("invoice_amount").alias("exempt_sales"))
    )
    worklist = join_summary(unrenewed, recent_sales, HOLDER_KEY, "left").select(
        "certificate_no",
        "customer_name",
        "state_code",
        "days_to_expiry",
        *fill_nulls_with_zero("exempt_sales"),
    )
    return rank_descending(worklist, "exempt_sales", "certificate_no", "priority")


def certificate_coverage_spans(ledger: Ledger) -> DataFrame:
    """Return each holder's contiguous coverage spans, with the gap in days before each span."""
    previous_end = F.lag("last_day").over(
        Window.partitionBy(*HOLDER_KEY).orderBy("first_day")
    )
    return ledger.cover_spans.select(
        *HOLDER_KEY,
        F.col("first_day").alias("covered_from"),
        F.col("last_day").alias("covered_to"),
        F.col("num_periods").alias("num_certificates"),
        (F.datediff("first_day", previous_end) - 1).alias("lapse_days"),
    )


def certificate_register(certificates: DataFrame, as_of: date) -> DataFrame:
    """Count each holder's certificates on file and those valid on `as_of`.

    `valid_until` is the latest expiry date among the valid ones, or null if any never expires.
    """
    is_valid = in_date_range(F.lit(as_of), "issued_date", "expiry_date")
    has_open_ended = F.bool_or(is_valid & F.col("expiry_date").isNull())
    return certificates.groupBy(*HOLDER_KEY).agg(
        F.count("*").alias("on_file"),
        F.count_if(is_valid).alias("valid_certificates"),
        F.when(~has_open_ended, F.max(F.when(is_valid, F.col("expiry_date")))).alias(
            "valid_until"
        ),
    )


def _enrich_certificates(ledger: Ledger) -> DataFrame:
    return ledger.with_customer(ledger.with_state(ledger.exemption_certificates))


def _get_expiring_certificates(
    ledger: Ledger, as_of: date, horizon_days: int
) -> DataFrame:
    cutoff_date = as_of + timedelta(days=horizon_days)
    return (
        _enrich_certificates(ledger)
        .where(F.col("expiry_date").between(F.lit(as_of), F.lit(cutoff_date)))
        .withColumn("days_to_expiry", F.datediff("expiry_date", F.lit(as_of)))
    )
