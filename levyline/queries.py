"""Report entry points that take a SparkSession and a directory of Parquet tables.

These functions back the CLI and do not save their results. To run a report on other sources,
or several reports on one `Ledger`, call the operators directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from levyline.functions.dates import DEFAULT_AS_OF
from levyline.models import anomalies, categories, forecast, miscollection, segments
from levyline.operators import (
    buyers,
    certificate_changes,
    certificates,
    completeness,
    exemptions,
    integrity,
    ledger,
    merging,
    quoting,
    rate_errors,
    rate_notices,
    rate_table,
    sales,
    sampling,
    sketches,
    staging,
)
from levyline.operators.ledger import Ledger
from levyline.sizing import sized_report

# Sales


@sized_report
def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to its invoice, customer, jurisdiction, product and rate in effect."""
    return ledger.transaction_detail(Ledger.open(spark, data_dir))


@sized_report
def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice count, gross sales, taxable base and tax collected by state."""
    return sales.sales_by_state(Ledger.open(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and tax by month, with month-over-month growth."""
    return sales.monthly_trend(Ledger.open(spark, data_dir))


@sized_report
def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, share of sales and tax by product category."""
    return sales.category_contribution(Ledger.open(spark, data_dir))


@sized_report
def exemption_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exempt share of sales by customer type."""
    return sales.exemption_utilization(Ledger.open(spark, data_dir))


@sized_report
def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and tax by state, category and quarter, including all subtotals."""
    return sales.dashboard_subtotals(Ledger.open(spark, data_dir))


# Tax determination


def calculate_sales_tax(
    spark: SparkSession, data_dir: str, sales: str | None = None
) -> DataFrame:
    """Determine each sale's expected tax and the reason for it, using only rates and certificates.

    `sales` is the path of a Parquet table with customer_id, jurisdiction_id, product_id, txn_date,
    quantity and unit_price. If omitted, the billing feed's upsert events are used.
    """
    tables = Ledger.open(spark, data_dir)
    if sales is not None:
        return quoting.quote_tax(spark.read.parquet(sales), tables)
    upserts_df = tables.billing_feed.where(merging.is_upsert()).select(
        "event_id", *quoting.SALE_INPUT_COLUMNS
    )
    return quoting.quote_tax(upserts_df.distinct(), tables).drop(
        *quoting.SALE_INPUT_COLUMNS
    )


@sized_report
def rate_change_impact(
    spark: SparkSession,
    data_dir: str,
    state_code: str = "CA",
    tax_category: str = "TPP",
) -> DataFrame:
    """Compute the tax shortfall against the rate in effect for lines in one state and category."""
    return rate_errors.rate_change_impact(
        Ledger.open(spark, data_dir), state_code, tax_category
    )


@sized_report
def superseded_rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines still charged at the previous rate after a rate change."""
    return rate_errors.superseded_rate_lines(Ledger.open(spark, data_dir))


@sized_report
def home_state_sourcing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interstate sales taxed at the home state's rate instead of the destination's."""
    return rate_errors.home_state_sourcing_errors(Ledger.open(spark, data_dir))


@sized_report
def systemic_rate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and periods where frequent billing errors suggest a misconfigured rate."""
    return rate_errors.systemic_rate_errors(Ledger.open(spark, data_dir))


# Rate table


def taxability_matrix(
    spark: SparkSession, data_dir: str, states: Sequence[str] = rate_table.MAIN_STATES
) -> DataFrame:
    """Return the current tax treatment of each category in each of the given states."""
    return rate_table.taxability_matrix(Ledger.open(spark, data_dir), states)


@sized_report
def missing_rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines with no matching tax rate."""
    return rate_table.missing_rate_lines(Ledger.open(spark, data_dir))


def rate_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rate periods and the sales double-counted as a result."""
    return rate_table.rate_period_overlaps(Ledger.open(spark, data_dir))


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no tax rate and the sales that fall within them."""
    return rate_table.rate_coverage_gaps(Ledger.open(spark, data_dir))


# Exemptions and certificates


def exemption_certificate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exempt invoices with a missing or expired certificate."""
    return exemptions.exemption_certificate_audit(Ledger.open(spark, data_dir))


def exempt_invoice_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exempt invoice's supporting certificate, or the reason it has none."""
    return exemptions.exempt_invoice_support(Ledger.open(spark, data_dir))


def exemption_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exempt invoices that rely on a certificate type the customer is not eligible for."""
    return exemptions.exemption_type_mismatches(Ledger.open(spark, data_dir))


def expiring_certificates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find certificates that expire in the next 180 days."""
    return certificates.expiring_certificates(Ledger.open(spark, data_dir), as_of)


def expired_certificate_usage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List expired certificates and whether exempt sales continued after expiry."""
    return certificates.expired_certificate_usage(Ledger.open(spark, data_dir), as_of)


def renewal_priority_worklist(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank expiring certificates with no renewal by the sales that depend on them."""
    return certificates.renewal_priority_worklist(Ledger.open(spark, data_dir), as_of)


def certificate_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous certificate coverage periods and the gaps between them."""
    return certificates.certificate_coverage_spans(Ledger.open(spark, data_dir))


def buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer by matching names and certificate numbers."""
    return buyers.buyer_groups(Ledger.open(spark, data_dir))


def buyer_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exemption exposure per buyer and how much linked accounts' certificates could cover."""
    return buyers.buyer_group_exposure(Ledger.open(spark, data_dir))


# Economic nexus


# Returns and remittance


# Exposure


def certificate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure that pending certificate changes would resolve or add."""
    return certificate_changes.certificate_change_impact(Ledger.open(spark, data_dir))


@sized_report
def rate_notice_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of pending rate notices on the tax due for past sales."""
    return rate_notices.rate_notice_restatement(Ledger.open(spark, data_dir))


# Data quality


def detail_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lines and amounts that the detail view drops, leaves unrated or duplicates."""
    return completeness.detail_tie_out(Ledger.open(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales billed twice under different invoice numbers."""
    return completeness.duplicate_invoices(Ledger.open(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each invoice number sequence."""
    return completeness.invoice_number_gaps(Ledger.open(spark, data_dir))


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged insert's resolved value for the target column that has a default."""
    return staging.apply_column_defaults(Ledger.open(spark, data_dir).staged_rows)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys, in arrival order, to staged inserts with no primary key."""
    tables = Ledger.open(spark, data_dir)
    return staging.assign_surrogate_keys(
        tables, staging.parse_records(tables.staged_rows)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns across stored and staged rows."""
    return integrity.check_not_null(
        staging.append_staged_rows(Ledger.open(spark, data_dir))
    )


@sized_report
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys across stored and staged rows."""
    return integrity.check_unique_keys(
        staging.append_staged_rows(Ledger.open(spark, data_dir))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys across stored and staged rows."""
    return integrity.check_foreign_keys(
        staging.append_staged_rows(Ledger.open(spark, data_dir))
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range values across stored and staged rows."""
    return integrity.check_value_rules(
        staging.append_staged_rows(Ledger.open(spark, data_dir))
    )


# Samples and estimates


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of invoices, stratified by state and size band."""
    return sampling.stratified_audit_sample(
        Ledger.open(spark, data_dir), per_stratum, seed
    )


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, points: int = 1000
) -> DataFrame:
    """Sample lines at fixed intervals of the cumulative sales amount."""
    return sampling.monetary_unit_sample(Ledger.open(spark, data_dir), points)


def sampled_exposure_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 100_000, seed: int = 0
) -> DataFrame:
    """Estimate total exposure and its standard error from a sample of invoices."""
    return sampling.sampled_exposure_estimate(
        Ledger.open(spark, data_dir), sample_size, seed
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and exempt buyer counts by state and month."""
    return sketches.approx_distinct_buyers(Ledger.open(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of invoice amounts by state."""
    return sketches.approx_invoice_quantiles(Ledger.open(spark, data_dir))


@sized_report
def approx_frequent_finding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for a large share of incorrectly taxed lines."""
    return sketches.approx_frequent_finding_products(Ledger.open(spark, data_dir))


# Models


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's tax category from its name."""
    return categories.product_category_classifier(Ledger.open(spark, data_dir).products)


@sized_report
def miscollection_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = miscollection.DEFAULT_CUTOFF
) -> DataFrame:
    """Train on invoices before the cutoff and score the rest for risk of incorrect tax."""
    return miscollection.miscollection_risk_model(Ledger.open(spark, data_dir), cutoff)


def state_tax_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = forecast.DEFAULT_FIRST_MONTH,
    months: int = 6,
) -> DataFrame:
    """Compare forecast and actual tax collections by state and month."""
    return forecast.state_tax_forecast(
        Ledger.open(spark, data_dir), first_month, months
    )


def customer_compliance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by size, exempt purchases and interstate shipping."""
    return segments.customer_compliance_segments(Ledger.open(spark, data_dir))


@sized_report
def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices by anomaly score relative to each customer's typical invoices."""
    return anomalies.invoice_anomaly_scores(Ledger.open(spark, data_dir))
