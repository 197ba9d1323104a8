"""Tests the standard audit against hand-calculated results for a small, synthetic year of sales."""

from datetime import date

import pytest

from levyline.operators import integrity
from levyline.plans.standard_audit import build_standard_reports
from tests.books import LedgerBuilder
from tests.support import values

CATEGORIES = ["TPP", "SAAS", "SERVICE", "GROCERY", "DIGITAL"]
# Each state's sales threshold and its rate per category. A zero rate means non-taxable.
STATES = {
    "CA": (500_000, [0.0825, 0, 0, 0, 0]),
    "TX": (500_000, [0.0825, 0.0625, 0.0825, 0, 0.0825]),
    "NY": (500_000, [0.0888, 0.0888, 0, 0, 0.0888]),
    "FL": (100_000, [0.07, 0, 0, 0, 0]),
    "WA": (100_000, [0.095, 0.095, 0.095, 0, 0.095]),
}
CUSTOMER_TYPES = [
    "RETAIL",
    "RESELLER",
    "NONPROFIT",
    "GOVERNMENT",
    "RESELLER",
    "RETAIL",
    "RETAIL",
]
# Single-line 2025 invoices, numbered from 1: customer, state, MM-DD, exempt, category, amount, tax.
SALES = [
    (1, "CA", "03-15", 0, "TPP", 12_000, 990),
    (6, "CA", "08-20", 0, "TPP", 6_000, 495),
    (2, "TX", "04-10", 1, "TPP", 24_000, 0),
    (5, "WA", "05-05", 1, "TPP", 9_600, 0),
    (3, "NY", "06-01", 1, "SAAS", 20_000, 0),
    (2, "TX", "04-18", 0, "SAAS", 10_000, 625),
    (1, "CA", "02-11", 0, "SAAS", 5_000, 0),
    (4, "FL", "03-22", 1, "TPP", 3_600, 0),
    (7, "NY", "07-09", 0, "TPP", 510, 45.29),
    (5, "WA", "09-14", 0, "DIGITAL", 3_000, 285),
    (6, "CA", "05-30", 0, "GROCERY", 2_000, 0),
    (2, "TX", "10-02", 0, "TPP", 4_800, 432),
    *[(4, "FL", f"{month:02}-20", 0, "TPP", 24_000, 1680) for month in range(1, 9)],
]
# Tax returns for 2025: state, month and amount remitted.
RETURNS = [
    ("CA", 3, 990),
    ("CA", 8, 450),
    ("TX", 4, 625),
    ("TX", 10, 432),
    ("NY", 7, 45.29),
    *[("FL", month, 1680) for month in range(1, 9)],
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    builder = LedgerBuilder(tmp_path_factory.mktemp("worked-example"))
    jurisdiction_ids = {
        state: builder.jurisdiction(state, threshold)
        for state, (threshold, _) in STATES.items()
    }
    product_ids = {category: builder.product(category) for category in CATEGORIES}
    for state, (_, rates) in STATES.items():
        for category, rate in zip(CATEGORIES, rates):
            end_date = "2025-06-30" if (state, category) == ("CA", "TPP") else None
            rate_key = {
                "jurisdiction_id": jurisdiction_ids[state],
                "tax_category": category,
            }
            builder.rate(
                rate, "2025-01-01", end_date, is_taxable=int(rate > 0), **rate_key
            )
    builder.rate(0.0875, "2025-07-01", jurisdiction_id=jurisdiction_ids["CA"])
    for customer_type in CUSTOMER_TYPES:
        builder.customer(kind=customer_type)
    builder.certificate(
        "2024-01-01",
        "2026-09-30",
        customer_id=2,
        jurisdiction_id=jurisdiction_ids["TX"],
    )
    builder.certificate(
        "2023-05-01", None, customer_id=4, jurisdiction_id=jurisdiction_ids["FL"]
    )
    builder.certificate(
        "2022-01-01",
        "2024-12-31",
        customer_id=3,
        jurisdiction_id=jurisdiction_ids["NY"],
    )
    for customer_id, state, month_day, is_exempt, category, amount, tax in SALES:
        foreign_keys = {
            "customer_id": customer_id,
            "jurisdiction_id": jurisdiction_ids[state],
        }
        builder.sale(
            f"2025-{month_day}",
            amount,
            tax,
            is_exempt,
            product_ids[category],
            **foreign_keys,
        )
    for state, month, remitted in RETURNS:
        builder.tax_return(
            2025, month, remitted, jurisdiction_id=jurisdiction_ids[state]
        )
    return builder.ledger(spark)


@pytest.fixture(scope="module")
def report(ledger):
    reports_by_name = {
        report.name: report
        for report in build_standard_reports(date(2026, 6, 21)).values()
    }

    def run_report(name, *columns):
        return values(
            reports_by_name[name].operator(ledger, **reports_by_name[name].arguments),
            *columns,
        )

    return run_report


def test_sales_by_state(report):
    assert report("sales_by_state") == [
        ("FL", 9, 195_600, 195_600, 13_440),
        ("TX", 3, 38_800, 38_800, 1057),
        ("CA", 4, 25_000, 18_000, 1485),
        ("NY", 2, 20_510, 20_510, 45.29),
        ("WA", 2, 12_600, 12_600, 285),
    ]


def test_certificate_audit(report):
    columns = ["invoice_no", "certificate_no", "risk_flag", "exempt_sales_at_risk"]
    assert report("exemption_certificate_audit", *columns) == [
        ("INV-5", "CERT-3", "CERTIFICATE EXPIRED", 20_000),
        ("INV-4", None, "NO CERTIFICATE ON FILE", 9600),
    ]


def test_taxability_matrix(report):
    taxable, exempt = "Taxable", "Exempt"
    assert report("taxability_matrix", "tax_category", *STATES) == [
        ("DIGITAL", exempt, taxable, taxable, exempt, taxable),
        ("GROCERY", exempt, exempt, exempt, exempt, exempt),
        ("SAAS", exempt, taxable, taxable, exempt, taxable),
        ("SERVICE", exempt, taxable, exempt, exempt, taxable),
        ("TPP", taxable, taxable, taxable, taxable, taxable),
    ]


def test_monthly_trend(report):
    sales = [24_000, 29_000, 39_600, 58_000, 35_600, 44_000, 24_510, 30_000, 3000, 4800]
    growth = [None, 20.8, 36.6, 46.5, -38.6, 23.6, -44.3, 22.4, -90.0, 60.0]
    assert report("monthly_trend", "sales", "mom_growth_pct") == list(
        zip(sales, growth)
    )


def test_expiring_and_expired_certificate_reports(report):
    assert report("expiring_certificates", "certificate_no", "days_to_expiry") == [
        ("CERT-1", 101)
    ]
    usage = report("expired_certificate_usage", "certificate_no", "used_after_expiry")
    assert usage == [("CERT-3", 1)]


def test_rate_change_impact(report):
    assert report(
        "rate_change_impact", "invoice_no", "rate_in_effect", "shortfall"
    ) == [
        ("INV-1", 0.0825, 0),
        ("INV-2", 0.0875, 30),
    ]


def test_category_contribution(report):
    assert report("category_contribution") == [
        ("TPP", 252_510, 86.3, 15_402.29),
        ("SAAS", 35_000, 12.0, 625),
        ("DIGITAL", 3000, 1.0, 285),
        ("GROCERY", 2000, 0.7, 0),
    ]


def test_exemption_utilization(report):
    assert report("exemption_utilization") == [
        ("NONPROFIT", 20_000, 20_000, 100.0),
        ("RESELLER", 51_400, 33_600, 65.4),
        ("GOVERNMENT", 195_600, 3600, 1.8),
        ("RETAIL", 25_510, 0, 0.0),
    ]


def test_no_missing_rates_or_integrity_violations(report, ledger):
    assert report("missing_rate_lines") == []
    assert integrity.find_all_violations(ledger).isEmpty()
