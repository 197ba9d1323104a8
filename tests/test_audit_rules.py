"""Test the differences between similar audit rules, and their boundary conditions."""

from datetime import date

from pyspark.sql import functions as F

from levyline.operators import (
    certificates,
    completeness,
    exemptions,
    rate_errors,
    rate_table,
    sales,
)
from levyline.operators.ledger import transaction_detail
from tests.support import assert_matches_sql_definition, values

AS_OF = date(2026, 6, 21)


class TestRates:
    def test_effective_date_bounds_are_inclusive(self, spark, books):
        books.rate("0.05", end="2025-06-30")
        books.rate("0.06", start="2025-07-01")
        books.sale("2025-06-30")
        books.sale("2025-07-01")
        detail_df = transaction_detail(books.ledger(spark)).orderBy("txn_date")
        assert values(detail_df, "combined_rate") == [0.05, 0.06]

    def test_coverage_gaps_ignore_nested_periods_and_include_trailing_gap(
        self, spark, books
    ):
        books.rate(start="2024-01-01", end="2024-12-31")
        books.rate(start="2024-03-01", end="2024-03-31")
        books.rate(start="2025-04-01", end="2025-09-30")
        books.sale("2025-03-31")
        gaps_df = rate_table.rate_coverage_gaps(books.ledger(spark)).orderBy("gap_from")
        assert values(gaps_df, "gap_from", "gap_to", "affected_lines") == [
            ("2025-01-01", "2025-03-31", 1),
            ("2025-10-01", None, 0),
        ]

    def test_state_is_taxable_if_any_locality_is_taxable(self, spark, books):
        city_id = books.jurisdiction(locality="City")
        texas_id = books.jurisdiction("TX")
        books.rate(is_taxable=0)
        books.rate(start="2099-01-01", jurisdiction_id=city_id)
        books.rate(is_taxable=0, jurisdiction_id=texas_id)
        matrix_df = rate_table.taxability_matrix(books.ledger(spark), states=None)
        assert matrix_df.columns == ["tax_category", "CA", "TX"]
        assert values(matrix_df) == [("TPP", "Taxable", "Exempt")]

    def test_home_state_rate_must_match_tax_category(self, spark, books):
        texas_id = books.jurisdiction("TX")
        books.rate("0.08", jurisdiction_id=texas_id)
        books.rate("0.05")
        books.rate("0.03", tax_category="SAAS")
        for tax_charged in (8, 5, 3):
            books.sale(price=100, tax=tax_charged, jurisdiction_id=texas_id)
        errors_df = rate_errors.home_state_sourcing_errors(books.ledger(spark))
        assert values(errors_df) == [("CA", "TX", 3, 1, 3)]


class TestExemptions:

    def test_certificate_coverage_includes_issue_and_expiry_dates(self, spark, books):
        books.certificate("2025-03-10", "2025-03-20")
        for day in ("09", "10", "20", "21"):
            books.invoice(f"2025-03-{day}", exempt=1)
        support_df = exemptions.exempt_invoice_support(books.ledger(spark)).orderBy(
            "transaction_id"
        )
        assert values(support_df, "status", "days_outside") == [
            ("ISSUED_LATER", 1),
            ("COVERED", 0),
            ("COVERED", 0),
            ("EXPIRED", 1),
        ]

    def test_issue_date_ties_resolve_to_highest_valid_certificate_id(
        self, spark, books
    ):
        for expiry in (None, "2025-06-30", "2025-01-31"):
            books.certificate("2025-01-01", expiry)
        for txn_date in ("2025-01-15", "2025-03-15", "2025-09-15"):
            books.invoice(txn_date, exempt=1)
        support_df = exemptions.exempt_invoice_support(books.ledger(spark)).orderBy(
            "transaction_id"
        )
        assert values(support_df, "certificate_id") == [3, 2, 1]

    def test_no_type_mismatch_if_any_valid_certificate_matches(self, spark, books):
        reseller_id = books.customer(kind="RESELLER")
        books.certificate(customer_id=reseller_id, exemption_type="NONPROFIT")
        books.certificate(
            expires="2025-03-31", customer_id=reseller_id, exemption_type="RESALE"
        )
        books.invoice("2025-03-31", exempt=1, customer_id=reseller_id)
        books.invoice("2025-04-01", exempt=1, customer_id=reseller_id)
        assert values(exemptions.exemption_type_mismatches(books.ledger(spark))) == [
            (2, "INV-2", "RESELLER", "CERT-1", "NONPROFIT", 0)
        ]

    def test_expired_and_expiring_worklists_split_at_as_of_date(self, spark, books):
        for expiry in ("2026-06-20", "2026-06-21", "2026-12-18", "2026-12-19", None):
            books.certificate(expires=expiry)
        ledger = books.ledger(spark)
        expired_df = certificates.expired_certificate_usage(ledger, AS_OF)
        assert values(expired_df, "certificate_no", "used_after_expiry") == [
            ("CERT-1", 0)
        ]
        expiring_df = certificates.expiring_certificates(ledger, AS_OF)
        assert values(expiring_df, "days_to_expiry") == [0, 180]


class TestRemittance:

    def test_growth_skips_months_without_sales(self, spark, books):
        books.sale("2025-01-10", 100)
        books.sale("2025-03-10", 150)
        trend_df = sales.monthly_trend(books.ledger(spark))
        assert values(trend_df, "period", "mom_growth_pct") == [
            ("2025-01", None),
            ("2025-03", 50),
        ]


class TestDuplicates:
    def test_ignores_line_order_but_not_repeated_lines(self, spark, books):
        for prices in ([1, 2], [2, 1], [1, 1, 2], [1, 2, 2], []):
            invoice_id = books.invoice()
            for price in prices:
                books.line(invoice_id, price)
        books.invoice()
        duplicates_df = completeness.duplicate_invoices(books.ledger(spark))
        assert values(duplicates_df, "transaction_id", "original_transaction_id") == [
            (2, 1)
        ]

    def test_fingerprint_collisions_do_not_affect_results(
        self, spark, books, monkeypatch
    ):
        for prices in ([1, 2], [1], [2, 1], [1, 2, 3], [1], [1, 1, 2], [3, 2, 1]):
            invoice_id = books.invoice()
            for price in prices:
                books.line(invoice_id, price)
        monkeypatch.setattr(completeness, "_fingerprint", lambda: F.min(F.lit(0)))
        duplicates_df = completeness.duplicate_invoices(books.ledger(spark))
        assert duplicates_df.count() == 3
        assert_matches_sql_definition(
            duplicates_df, str(books.folder), "duplicate_invoices"
        )
