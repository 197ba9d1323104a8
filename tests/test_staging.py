"""Tests for parsing, validating and loading staged inserts. Malformed payloads are synthetic."""

from decimal import Decimal

import pytest

from levyline import Ledger, queries
from levyline.operators import integrity
from levyline.operators.staging import parse_records, extract_table_rows
from levyline.plans.loads import load_staged_rows
from levyline.schema import STORED_TABLES, TAX_RETURNS
from tests.support import to_multiset, read_saved_table, values

VALID_PAYLOADS = [
    "{}",
    ' \n{ "period_year" : 2025 }\t',
    '{"period_year":null,"filed_date":null}',
    '{"tax_remitted":12}',
    '{"tax_remitted":1.5e2}',
    '{"return_id":9223372036854775807}',
    '{"filed_date":"2024-02-29"}',
    '{"PERIOD_YEAR":"two","quantity":"two","memo":{"period_year":"two"}}',
    '{"period_year":2025,"memo":{"k":1,"k":2}}',
    '{"memo":1,"memo":2,"quantity":[{"k":1,"k":2}],"quantity":3,"period_year":2025}',
    '{"broken":1,"items":2,"_seal":3}',
]
UNREADABLE = [
    None,
    "",
    "null",
    "[]",
    '"{}"',
    '{"period_year":2025',
    '{"period_year":2025} and more',
    '{"period_year":2025}{}',
    '{"period_year":2025},0]',
    '{"period_year":2025},{"_seal":0}]}',
    '{"period_year":{"k":1,"k":2}}',
    '{"memo":[1,}',
    '{"memo":NaN}',
    '{"period_year":2025,}',
    "{'period_year':2025}",
    '{"period_year":"2025"}',
    '{"period_year":2025.5}',
    '{"period_year":2025,"period_year":2026}',
    '{"period_year":""}',
    '{"period_year":true}',
    '{"period_year":[2025]}',
    '{"period_year":2147483648}',
    '{"return_id":9223372036854775808}',
    '{"tax_remitted":"12.50"}',
    '{"tax_remitted":true}',
    '{"tax_remitted":NaN}',
    '{"tax_remitted":1e30}',
    '{"filed_date":"2025-02-29"}',
    '{"filed_date":"2025-2-1"}',
    '{"filed_date":"2025-02-01T10:00"}',
    '{"filed_date":"2025-02-01\\n"}',
    '{"filed_date":20250201}',
]

CUSTOMER = {"customer_name": "New", "customer_type": "RETAIL", "state_code": "CA"}
INVOICE = {"customer_id": 1, "jurisdiction_id": 1, "txn_date": "2026-07-01"}
LINE = {"product_id": 1, "quantity": 1, "unit_price": 5}


def test_parses_only_single_json_objects_with_valid_field_types(spark, books):
    for payload in VALID_PAYLOADS + UNREADABLE:
        books.staged("tax_returns", payload)
    books.staged("Tax_Returns", "{}")
    books.staged(None, "{}")
    books.redeliver("staged_rows", 0)
    records_df = parse_records(books.ledger(spark).staged_rows, keep_payload=True)
    parsed_payloads = values(
        extract_table_rows(records_df, TAX_RETURNS, "payload"), "payload"
    )
    assert sorted(parsed_payloads) == sorted(VALID_PAYLOADS)


def test_defaults_apply_only_to_missing_fields(spark, books):
    for field_json in ("", '"tax_remitted":null', '"tax_remitted":0'):
        books.staged("tax_returns", f"{{{field_json}}}")
    books.staged("tax_returns", '{"tax_remitted":9999999999999999.99}')
    books.staged("jurisdictions", "{}")
    result_df = queries.apply_column_defaults(spark, books.save()).orderBy("record_id")
    assert [(row.final_value, row.was_defaulted) for row in result_df.collect()] == [
        (0, True),
        (None, False),
        (0, False),
        (Decimal("9999999999999999.99"), False),
        (100_000, True),
    ]


def test_negative_amount_fails_validation_even_if_it_rounds_to_zero(spark, books):
    for line_id, price in enumerate(["-0.004", "-4e-30", "-0.0", "0.004"], start=1):
        books.staged("invoice_lines", f'{{"line_id":{line_id},"unit_price":{price}}}')
    books.staged("tax_rates", '{"rate_id":9,"combined_rate":-0.0000004}')
    assert sorted(
        values(queries.check_value_rules(spark, books.save()), "rule", "key_value")
    ) == [
        ("combined_rate", "9"),
        ("unit_price", "1"),
        ("unit_price", "2"),
    ]


def test_surrogate_keys_start_after_existing_and_explicit_keys(spark, books):
    books.staged("customers", CUSTOMER)
    books.staged("customers", {"customer_id": 40})
    books.staged("customers", {"customer_id": None})
    books.staged("invoices", {})
    books.redeliver("staged_rows")
    keys_df = queries.assign_surrogate_keys(spark, books.save()).orderBy("record_id")
    assert values(keys_df) == [
        (1, "customers", 41),
        (3, "customers", 42),
        (4, "invoices", 1),
    ]


def test_load_outcomes_depend_on_parent_rows_and_arrival_order(spark, books, out):
    books.invoice()
    new_customer_invoice = INVOICE | {"customer_id": 7}
    cases = [
        ("invoice_lines", LINE | {"transaction_id": 10}, "ACCEPTED"),
        (
            "invoices",
            new_customer_invoice | {"transaction_id": 10, "invoice_no": "A"},
            "ACCEPTED",
        ),
        ("customers", {"customer_id": 7}, "NOT_NULL"),
        ("customers", CUSTOMER | {"customer_id": 7}, "ACCEPTED"),
        ("invoices", INVOICE | {"transaction_id": 11, "invoice_no": "INV-1"}, "UNIQUE"),
        ("invoices", INVOICE | {"transaction_id": 11, "invoice_no": "B"}, "UNIQUE"),
        ("invoice_lines", LINE | {"transaction_id": 11}, "FOREIGN_KEY"),
        ("invoice_lines", LINE | {"transaction_id": 11, "quantity": 0}, "CHECK"),
        ("credit_memos", {}, "UNREADABLE"),
    ]
    for table, payload, _ in cases:
        books.staged(table, payload)
    outcomes_df = load_staged_rows(spark, books.save(), out).orderBy("record_id")
    assert values(outcomes_df, "outcome") == [outcome for *_, outcome in cases]
    assert values(read_saved_table(spark, out, "invoice_lines")) == [
        (1, 10, 1, 1, 5, 0)
    ]
    quarantine_df = read_saved_table(spark, out, "quarantined_records").orderBy(
        "record_id"
    )
    assert values(quarantine_df, "payload", "reason")[0] == (
        '{"customer_id": 7}',
        "NOT_NULL",
    )
    assert quarantine_df.count() == 6


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    accepted_df = load_staged_rows(spark, awkward_dir, output_dir).where(
        "outcome = 'ACCEPTED'"
    )
    return output_dir, dict(accepted_df.groupBy("target_table").count().collect())


def test_load_appends_accepted_rows_without_new_violations(spark, awkward_dir, loaded):
    output_dir, accepted_counts = loaded
    before = Ledger.open(spark, awkward_dir)
    after = Ledger.open(spark, output_dir)
    for name in STORED_TABLES:
        assert after[name].count() == before[name].count() + accepted_counts.get(
            name, 0
        )
    assert to_multiset(integrity.find_all_violations(after)) == to_multiset(
        integrity.find_all_violations(before)
    )


def test_load_is_idempotent(spark, awkward_dir, loaded):
    output_dir, _ = loaded
    before = {
        name: to_multiset(read_saved_table(spark, output_dir, name))
        for name in STORED_TABLES
    }
    load_staged_rows(spark, awkward_dir, output_dir)
    assert {
        name: to_multiset(read_saved_table(spark, output_dir, name))
        for name in STORED_TABLES
    } == before
