"""Test boundary conditions of reports, checks and merges against hand-computed results."""

from levyline import queries
from levyline.plans import merges
from tests.support import values


def rows(query, spark, books, *columns):
    """Run the query and return its rows sorted, with nulls first."""
    result = values(query(spark, books.save()), *columns)
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def test_subtotals_count_multi_category_invoice_once(spark, books):
    books.line(
        books.sale("2025-03-31", price=100, tax=5),
        price=40,
        product_id=books.product("SAAS"),
    )
    books.sale("2025-04-01", price=7, exempt=1)
    subtotals = rows(queries.dashboard_subtotals, spark, books)
    assert len(subtotals) == 16
    assert [row for row in subtotals if row[0] in (1, 2, 7)] == [
        (1, "CA", "SAAS", "ALL", 1, 40, 0, 0),
        (1, "CA", "TPP", "ALL", 2, 107, 7, 5),
        (2, "CA", "ALL", "2025-Q1", 1, 140, 0, 5),
        (2, "CA", "ALL", "2025-Q2", 1, 7, 7, 0),
        (7, "ALL", "ALL", "ALL", 2, 147, 7, 5),
    ]


def test_superseded_rate_lines_match_only_immediately_preceding_rate(spark, books):
    books.rate("0.04", "2023-01-01", "2023-12-31")
    books.rate("0.06", "2024-01-01", "2024-06-30")
    books.rate("0.05", "2025-01-01")
    books.sale("2025-01-01", tax=6)
    books.sale("2025-01-02", tax=4)
    books.sale("2025-01-03", tax=6, exempt=1)
    books.sale("2025-01-04", price="0.20", tax="0.01")
    assert rows(queries.superseded_rate_lines, spark, books) == [
        (1, 3, 2, "INV-1", "CA", 0, 5, 6, -1)
    ]


def test_systemic_errors_require_at_least_three_rows_and_ten_percent(spark, books):
    books.rate("0.05")
    taxes_by_month = {
        1: [7, 4, 8, "5.01", *[5] * 26],
        2: [7, 7, 7, *[5] * 28],
        3: [7, 7],
    }
    for month, taxes in taxes_by_month.items():
        for tax in taxes:
            books.sale(f"2025-0{month}-10", tax=tax)
    assert rows(queries.systemic_rate_errors, spark, books) == [
        (1, "TPP", "2025-01", 30, 3, -4.01, 0.04)
    ]


def test_renewal_must_cover_day_after_expiry(spark, books):
    for _ in range(4):
        books.customer()
    for customer_id, expiry in enumerate(
        ["2026-06-21", "2026-12-18", "2026-12-19", "2026-07-01", "2026-07-01"], 1
    ):
        books.certificate(expires=expiry, customer_id=customer_id)
    books.certificate("2026-07-02", customer_id=4)
    books.certificate("2026-07-03", customer_id=5)
    for txn_date, price in (
        ("2025-06-21", 1),
        ("2025-06-22", 20),
        ("2026-06-21", 300),
        ("2026-06-22", 4000),
    ):
        books.sale(txn_date, price, exempt=1, customer_id=2)
    books.sale("2026-01-01", 50_000)
    assert rows(queries.renewal_priority_worklist, spark, books) == [
        ("CERT-1", "Customer 1", "CA", 0, 0, 2),
        ("CERT-2", "Customer 2", "CA", 180, 320, 1),
        ("CERT-5", "Customer 5", "CA", 10, 0, 2),
    ]


def test_buyer_groups_link_accounts_transitively_by_name_and_certificate_number(
    spark, books
):
    for name, state in [
        ("Acme, Inc.", "CA"),
        ("ACME INC", "CA"),
        ("Other", "TX"),
        ("Acme Inc", "NY"),
        ("-", "CA"),
        (".", "CA"),
    ]:
        books.customer(name, state=state)
    books.certificate(expires="2020-12-31", customer_id=3, certificate_no="x-1")
    books.certificate(expires="2025-03-15", customer_id=4, certificate_no="X 1")
    expected_groups = [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
    assert rows(queries.buyer_groups, spark, books) == expected_groups

    books.rate("0.05")
    books.sale("2025-03-15", 100, exempt=1, customer_id=2)
    books.sale("2025-03-16", 40, exempt=1, customer_id=3)
    books.sale("2025-03-15", 900, exempt=1, customer_id=4)
    books.sale("2025-03-15", 20, exempt=1, customer_id=5)
    assert rows(queries.buyer_group_exposure, spark, books) == [
        (2, 3, 2, 7, 5),
        (5, 1, 1, 1, 0),
    ]


def test_certificate_date_change_covers_one_sale_and_exposes_another(spark, books):
    books.rate("0.10")
    books.certificate("2025-02-01", "2025-03-31")
    books.change(issued_date="2025-01-01", expiry_date="2025-02-28")
    for month, price in enumerate([10, 200, 3000, 40_000], start=1):
        books.sale(f"2025-0{month}-01", price, exempt=1)
    assert rows(queries.certificate_change_impact, spark, books) == [
        ("CA", 4001, 4300, 1, 300)
    ]


def test_rate_notice_end_dates_both_overlapping_rates(spark, books):
    books.rate("0.05", "2025-01-01")
    books.rate("0.04", "2025-02-01", "2025-12-31")
    books.rate("0.03", "2026-01-01")
    books.notice("0.08", "2025-03-01", at="2026-07-02T09:00")
    books.notice("0.07", "2025-03-01")
    books.notice("0.02", "2026-01-01")
    books.notice("0.01", "2024-06-01")
    books.notice("0.09", "2025-06-01", jurisdiction_id=9)
    columns = ["rate_id", "combined_rate", "effective_to", "origin"]
    assert rows(merges.merge_rate_notices, spark, books, *columns) == [
        (1, 0.05, "2025-02-28", "KEPT"),
        (2, 0.04, "2025-02-28", "KEPT"),
        (3, 0.02, None, "UPDATED"),
        (4, 0.01, "2024-12-31", "INSERTED"),
        (5, 0.08, "2025-12-31", "INSERTED"),
    ]
    for txn_date in ("2024-06-01", "2025-02-28", "2025-03-01"):
        books.sale(txn_date)
    assert rows(queries.rate_notice_restatement, spark, books) == [
        ("CA", "2024-06", 0, 1, 1, 1, 0),
        ("CA", "2025-02", 9, 9, 0, 0, 0),
        ("CA", "2025-03", 9, 8, -1, 0, 0),
    ]


def test_tie_out_classifies_each_line_by_first_failed_check(spark, books):
    books.rate("0.05", "2025-01-01")
    books.rate("0.06", "2025-06-01")
    books.line(99, 1, product_id=9)
    books.sale(price=2, customer_id=9, jurisdiction_id=9)
    books.sale(price=4, jurisdiction_id=9, product_id=9)
    for txn_date, price in (("2024-12-31", 8), ("2025-05-31", 16), ("2025-06-01", 32)):
        books.sale(txn_date, price, tax=1)
    assert rows(queries.detail_tie_out, spark, books) == [
        ("MANY_RATES", 1, 32, 1, 2, 64),
        ("NO_CUSTOMER", 1, 2, 0, 0, 0),
        ("NO_INVOICE", 1, 1, 0, 0, 0),
        ("NO_JURISDICTION", 1, 4, 0, 0, 0),
        ("NO_PRODUCT", 0, 0, 0, 0, 0),
        ("NO_RATE", 1, 8, 1, 1, 8),
        ("ONE_RATE", 1, 16, 1, 1, 16),
    ]


def test_gap_detection_ignores_malformed_invoice_numbers(spark, books):
    for invoice_no in [
        "A-1",
        "A-002",
        "A-2",
        "A-6",
        "a-4",
        "A-4 ",
        "A-4\n",
        "A-4X",
        "B-9",
        "B-" + "9" * 18,
        "A-" + "1" * 19,
    ]:
        books.invoice(invoice_no=invoice_no)
    assert rows(queries.invoice_number_gaps, spark, books) == [
        ("A", 3, 5, 3),
        ("B", 10, 10**18 - 2, 10**18 - 11),
    ]


def test_constraint_checks_count_stored_and_parseable_staged_rows_once(spark, books):
    books.tax_return(2025, 12)
    period = {"jurisdiction_id": 1, "period_year": 2025, "period_month": 12}
    books.staged("tax_returns", period | {"return_id": 1, "tax_remitted": -5})
    books.redeliver("staged_rows")
    books.staged(
        "tax_returns",
        period | {"jurisdiction_id": 7, "period_month": 13, "tax_remitted": None},
    )
    books.staged("tax_returns", period | {"jurisdiction_id": 8, "period_month": 0})
    books.staged("tax_returns", {"jurisdiction_id": 8})
    books.staged("tax_returns", {"jurisdiction_id": 8})
    books.staged("tax_returns", {"jurisdiction_id": 9, "period_month": "13"})
    books.staged("jurisdictions", {"jurisdiction_id": 7, "state_code": ""})
    assert rows(queries.check_not_null, spark, books) == [
        ("jurisdictions", "state_name", "7", 1),
        ("tax_returns", "period_month", "(none)", 2),
        ("tax_returns", "period_year", "(none)", 2),
        ("tax_returns", "tax_remitted", "(none)", 1),
    ]
    assert rows(queries.check_unique_keys, spark, books) == [
        ("tax_returns", "jurisdiction_id,period_year,period_month", "1|2025|12", 2),
        ("tax_returns", "return_id", "1", 2),
    ]
    assert rows(queries.check_foreign_keys, spark, books) == [
        ("tax_returns", "jurisdiction_id", "8", 3)
    ]
    assert rows(queries.check_value_rules, spark, books) == [
        ("tax_returns", "period_month", "(none)", 2)
    ]


def test_billing_merge_applies_latest_valid_event_per_line_and_invoice(spark, books):
    invoice_id = books.sale(price=10)
    books.line(invoice_id, 20)
    books.line(invoice_id, 30)
    books.event(line=1, unit_price=11)
    books.event(line=1, unit_price=12)
    books.event(line=1, at="2026-07-09T09:00", quantity=0)
    books.event(line=2, at="2026-07-03T09:00", kind="VOID", txn_date="2026-01-01")
    books.event(line=2, at="2026-07-02T09:00", txn_date="2026-02-02")
    books.event(line=4, transaction_id=2)
    columns = ["line_id", "unit_price", "txn_date", "origin"]
    assert rows(merges.merge_billing_feed, spark, books, *columns) == [
        (1, 12, "2026-02-02", "UPDATED"),
        (3, 30, "2026-02-02", "KEPT"),
        (4, 100, "2026-07-01", "INSERTED"),
    ]


def test_upsert_after_delete_restores_certificate(spark, books):
    for _ in range(3):
        books.certificate(expires="2025-01-01")
    books.change(1, at="2026-07-02T09:00")
    books.change(1, kind="DELETE")
    books.change(2)
    books.change(2, kind="DELETE")
    books.change(3, customer_id=None)
    books.change(4, expiry_date="2030-01-01")
    books.change(5, kind="DELETE")
    columns = ["certificate_id", "expiry_date", "origin"]
    assert rows(merges.merge_certificate_changes, spark, books, *columns) == [
        (1, None, "UPDATED"),
        (3, "2025-01-01", "KEPT"),
        (4, "2030-01-01", "INSERTED"),
    ]


def test_upsert_keeps_latest_return_and_assigns_sequential_ids_to_new_periods(
    spark, books
):
    books.tax_return(2025, 3, 10, "2025-04-10", return_id=40)
    period = {"jurisdiction_id": 1, "period_year": 2025}
    books.staged(
        "tax_returns",
        period | {"period_month": 3, "return_id": 7},
        at="2026-07-02T09:00",
    )
    books.staged("tax_returns", period | {"period_month": 3, "tax_remitted": 99})
    books.redeliver("staged_rows")
    for month in (5, 4, 13):
        books.staged(
            "tax_returns", period | {"period_month": month, "tax_remitted": -month}
        )
    assert rows(merges.upsert_amended_returns, spark, books) == [
        (1, 2025, 3, 40, 0, None, 10, 2),
        (1, 2025, 4, 41, -4, None, None, 1),
        (1, 2025, 5, 42, -5, None, None, 1),
    ]
