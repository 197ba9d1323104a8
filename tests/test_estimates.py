"""Test that samples and sketches match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from levyline import queries
from levyline.operators import sampling
from levyline.sql_definitions import build_sql_definition
from tests.support import to_multiset, run_sql, values


@pytest.fixture(params=["awkward", "empty", "sf0.1"])
def data_dir(request, sample_dir, awkward_dir, empty_dir):
    return {"awkward": awkward_dir, "empty": empty_dir, "sf0.1": sample_dir("sf0.1")}[
        request.param
    ]


def query_exact_rows(data_dir: str, statement: str, **definitions: str) -> list[tuple]:
    subqueries = {
        key: f"({build_sql_definition(name)})" for key, name in definitions.items()
    }
    table = run_sql(data_dir, statement.format(**subqueries))
    return [tuple(row.values()) for row in table.to_pylist()]


def test_distinct_buyers(spark, data_dir):
    statement = """
        SELECT state_code, period, count(*), count(DISTINCT customer_id),
               count(DISTINCT customer_id) FILTER (exemption_applied = 1)
        FROM (SELECT *, unnest([strftime(txn_date, '%Y-%m'), 'ALL']) AS period FROM invoices)
        JOIN jurisdictions USING (jurisdiction_id) GROUP BY ALL
    """
    expected = {row[:2]: row[2:] for row in query_exact_rows(data_dir, statement)}
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (invoice_count, *buyer_counts) in expected.items():
        assert actual[key][0] == invoice_count
        for estimate, count in zip(actual[key][1:], buyer_counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_invoice_quantiles(spark, data_dir):
    statement = "SELECT state_code, exemption_applied, list(amount) FROM {invoices} GROUP BY ALL"
    groups = query_exact_rows(data_dir, statement, invoices="shipped_invoices")
    expected = {row[:2]: sorted(row[2]) for row in groups}
    actual = {
        row[:2]: row
        for row in queries.approx_invoice_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, amounts in expected.items():
        row, count = actual[key], len(amounts)
        assert row.num_invoices == count
        assert (row.min_amount, row.max_amount) == (amounts[0], amounts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = range(
                bisect_left(amounts, estimate), bisect_right(amounts, estimate)
            )
            assert any(
                abs(index + 1 - quantile * count) <= 0.001 * count + 1
                for index in positions
            )


def test_frequent_finding_products(spark, data_dir):
    statement = (
        "SELECT product_id, count(*) FROM {lines} WHERE billing_error <> 0 GROUP BY ALL"
    )
    counts = dict(query_exact_rows(data_dir, statement, lines="assessed_lines"))
    total_findings = sum(counts.values())
    rows = queries.approx_frequent_finding_products(spark, data_dir).collect()
    heavy_hitters = {
        product for product, count in counts.items() if count >= 0.002 * total_findings
    }
    assert {row.product_id for row in rows} >= heavy_hitters
    for row in rows:
        assert row.total_findings == total_findings
        assert counts[row.product_id] >= 0.001 * total_findings
        assert (
            abs(row.estimated_findings - counts[row.product_id])
            <= 0.001 * total_findings
        )


def test_stratified_sample_draws_up_to_thirty_per_stratum(spark, data_dir):
    statement = """
        SELECT transaction_id, state_code,
               if(amount < 500, 'SMALL', if(amount < 5000, 'MEDIUM', 'LARGE')), amount
        FROM {invoices}
    """
    population = set(query_exact_rows(data_dir, statement, invoices="shipped_invoices"))
    stratum_sizes = Counter(invoice[1:3] for invoice in population)
    sample = queries.stratified_audit_sample(spark, data_dir).collect()
    sample_sizes = Counter(row[1:3] for row in sample)
    assert sample_sizes == {
        stratum: min(size, 30) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:4] for row in sample} & population) == len(sample)
    for row in sample:
        assert row.stratum_size == stratum_sizes[row[1:3]]
        assert row.weight == row.stratum_size / sample_sizes[row[1:3]]


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, books):
    for _ in range(3000):
        books.sale()
    ledger = books.ledger(spark)
    sample = sampling.stratified_audit_sample(ledger, per_stratum=900)
    bucket_counts = Counter(
        (txn_id - 1) // 1000 for txn_id in values(sample, "transaction_id")
    )
    assert all(255 <= bucket_counts[bucket] <= 345 for bucket in range(3))
    reordered = ledger.replace(invoices=ledger.invoices.repartition(5, "invoice_no"))
    assert to_multiset(
        sampling.stratified_audit_sample(reordered, per_stratum=900)
    ) == to_multiset(sample)
    assert to_multiset(
        sampling.stratified_audit_sample(ledger, per_stratum=900, seed=1)
    ) != to_multiset(sample)


def test_monetary_unit_sample_assigns_boundary_point_to_earlier_line(spark, books):
    for line_id, price in ((-(2**62), 25), (7, 0), (2**40, 50), (2**62, 25)):
        books.line(1, price, line_id=line_id)
    sample = sampling.monetary_unit_sample(books.ledger(spark), points=2).orderBy(
        "line_id"
    )
    assert values(sample, "cumulative_amount", "hits") == [(25, 1), (75, 1)]
