"""Test batch job outputs, failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from levyline import Ledger, queries
from levyline.plans import backfill, close, drilldown, merges, store
from levyline.plans.loads import load_staged_rows
from levyline.plans.standard_audit import run_all_reports
from levyline.schema import STORED_TABLES
from levyline.session import ADAPTIVE_SETTINGS
from levyline.sources import tables
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    force_many_partitions,
    read_saved_table,
    values,
)


def snapshot_mtimes(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def fail_after_calls(max_calls: int, func):
    """Wrap `func` to allow `max_calls` calls, then raise InterruptedError to abort the job."""
    remaining_calls = iter(range(max_calls))

    def wrapper(*args):
        if next(remaining_calls, None) is None:
            raise InterruptedError
        return func(*args)

    return wrapper


class TestOpening:

    def test_does_not_modify_session_config(self, spark, books):
        session = spark.newSession()
        assert books.ledger(session).invoices.isEmpty()
        assert not any(session.conf.get(key, None) for key in ADAPTIVE_SETTINGS)


class TestStore:
    def test_retains_and_flags_rows_violating_constraints(self, spark, books, out):
        books.line(books.invoice(), price=-1, product_id=9)
        books.customer(customer_name=None)
        books.product(sku="SKU-1")
        summary = store.build_tax_store(spark, books.save(), out).where(
            "flagged_rows > 0"
        )
        assert values(summary, "table_name", "row_count", "flagged_rows") == [
            ("invoice_lines", 1, 1)
        ]
        assert set(values(read_saved_table(spark, out, "flagged_rows"))) == {
            ("invoice_lines", "unit_price", "1", 1, "CHECK"),
            ("invoice_lines", "product_id", "1", 1, "FOREIGN_KEY"),
            ("customers", "customer_name", "2", 1, "NOT_NULL"),
            ("products", "sku", "SKU-1", 2, "UNIQUE"),
        }

    def test_missing_column_uses_default_or_raises(self, spark, books, out):
        books.invoice(exempt=1)
        path = Path(books.save(), "invoices.parquet")
        pq.write_table(pq.read_table(path).drop_columns("exemption_applied"), path)
        store.build_tax_store(spark, str(books.folder), out)
        assert values(
            read_saved_table(spark, out, "invoices"), "exemption_applied"
        ) == [0]
        pq.write_table(pq.read_table(path).drop_columns("txn_date"), path)
        with pytest.raises(ValueError, match="txn_date"):
            store.build_tax_store(spark, str(books.folder), out)

    def test_rejects_partially_written_store_until_rebuilt(
        self, spark, books, awkward_dir, out, monkeypatch
    ):
        store.sql_over_saved_store(spark, books.save(), out)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(tables, "save_table", fail_after_calls(3, tables.save_table))
            store.build_tax_store(spark, awkward_dir, out)
        with pytest.raises(RuntimeError, match="partly written"):
            Ledger.open(spark, out)
        store.build_tax_store(spark, awkward_dir, out)
        for name in STORED_TABLES:
            assert to_multiset(Ledger.open(spark, out)[name]) == to_multiset(
                read_saved_table(spark, awkward_dir, name)
            )

    def test_rejects_input_dir_as_output_dir(self, spark, books):
        with pytest.raises(ValueError, match="must differ"):
            store.build_tax_store(spark, books.save(), f"file:{books.folder}/")

    def test_does_not_overwrite_externally_written_tables(
        self, spark, books, awkward_dir
    ):
        original_mtimes = snapshot_mtimes(books.save())
        with pytest.raises(ValueError, match="neither empty nor"):
            store.build_tax_store(spark, awkward_dir, str(books.folder))
        assert snapshot_mtimes(books.folder) == original_mtimes

    def test_sql_resolves_tables_aliases_and_detail_view(self, spark, books, out):
        books.rate("0.05")
        books.sale(price=40)
        statement = """
            SELECT line_amount * combined_rate FROM v_transaction_detail
            JOIN transactions USING (transaction_id) JOIN invoice_lines USING (line_id)
        """
        assert values(
            store.sql_over_saved_store(spark, books.save(), out, statement)
        ) == [(2,)]


class TestStandardAudit:

    def test_rerun_overwrites_selected_reports(
        self, spark, awkward_dir, empty_dir, out
    ):
        names = ["monthly_trend", "sales_by_state"]
        run_all_reports(spark, awkward_dir, out, names=names)
        manifest = run_all_reports(spark, empty_dir, out, names=names)
        assert values(manifest, "query_name", "row_count") == [
            (name, 0) for name in names[::-1]
        ]
        assert read_saved_table(spark, out, "sales_by_state").isEmpty()

    def test_rejects_unknown_report(self, spark, empty_dir, out):
        with pytest.raises(ValueError, match="no_such_report"):
            run_all_reports(spark, empty_dir, out, names=["no_such_report"])


@pytest.mark.parametrize(
    "job, merged, quarantine",
    [
        (
            merges.merge_billing_feed,
            ["invoices", "invoice_lines"],
            "quarantined_events",
        ),
        (
            merges.merge_certificate_changes,
            ["exemption_certificates"],
            "quarantined_changes",
        ),
        (merges.merge_rate_notices, ["tax_rates"], "quarantined_notices"),
        (merges.upsert_amended_returns, ["tax_returns"], "quarantined_returns"),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job, merged, quarantine):
    first_out = tmp_path / "once"
    second_out = tmp_path / "twice"
    input_mtimes = snapshot_mtimes(awkward_dir)
    job(spark, awkward_dir, str(first_out))
    assert snapshot_mtimes(awkward_dir) == input_mtimes
    quarantined_rows = to_multiset(read_saved_table(spark, first_out, quarantine))
    assert set(quarantined_rows.values()) == {1} and all(
        row[-1] for row in quarantined_rows
    )

    for path in input_mtimes:
        if not (first_out / path.name).exists():
            (first_out / path.name).symlink_to(path)
    job(spark, str(first_out), str(second_out))
    for name in merged:
        assert to_multiset(Ledger.open(spark, str(second_out))[name]) == to_multiset(
            Ledger.open(spark, str(first_out))[name]
        )


def test_merge_sorts_lines_for_pruning_and_splits_hot_key_across_files(
    spark, books, out
):
    for index in range(900):
        books.line(450 if index % 2 else 900 - index)
    books.event(line=1, transaction_id=7)
    with force_many_partitions(spark):
        merges.merge_billing_feed(spark, books.save(), out)
    files = sorted(Path(out, "invoice_lines.parquet").glob("*.parquet"))
    ids_by_file = [pq.read_table(path)["transaction_id"].to_pylist() for path in files]
    assert sum(ids_by_file, []) == sorted(sum(ids_by_file, []))
    assert (
        sum(7 in ids for ids in ids_by_file) == 1
        and sum(450 in ids for ids in ids_by_file) >= 4
    )


def test_drilldown_lookup_prunes_files_and_pushes_down_filters(
    spark, books, out, capsys
):
    for index in range(60):
        books.sale(f"2025-03-{index % 28 + 1:02d}", customer_id=index % 20)
    books.line(999)
    drilldown.ledger_drilldown(spark, books.save(), out, rows_per_block=5)
    store_mtimes = snapshot_mtimes(out)

    result = drilldown.look_up_ledger(
        spark, out, "customer_id", 3, date(2025, 3, 4), date(2025, 3, 16)
    )
    assert sorted(values(result, "transaction_id", "txn_date")) == [
        (4, "2025-03-04"),
        (44, "2025-03-16"),
    ]
    assert 5 * len(result.inputFiles()) < len(
        list(Path(out, "by_customer_id.parquet").rglob("*.parquet"))
    )
    result.explain("formatted")
    assert "EqualTo(customer_id,3)" in capsys.readouterr().out
    orphan_lines = drilldown.look_up_ledger(spark, out, "transaction_id", 999)
    assert values(orphan_lines, "invoice_no", "line_id") == [(None, 61)]
    assert snapshot_mtimes(out) == store_mtimes


def test_date_correction_moves_entire_invoice_to_new_period(spark, books, out):
    invoice_id = books.sale("2025-03-15", price=100, tax=5)
    books.line(invoice_id, price=40, tax=2)
    books.tax_return(2025, 3, 7, filed="2025-04-10")
    books.event(line=1, txn_date="2025-04-02")
    for _ in range(2):
        periods = merges.refresh_period_totals(spark, books.save(), out).orderBy("mo")
        assert values(periods) == [
            (1, 2025, 3, 140, 7, 0, 0, True),
            (1, 2025, 4, 0, 0, 140, 7, False),
        ]
        assert values(read_saved_table(spark, out, "period_totals")) == [
            (1, 2025, 4, 2, 140, 7)
        ]


def test_version_history_skips_noop_changes(spark, books, out):
    books.certificate()
    books.change(at="2026-07-01T09:00")
    books.change(at="2026-07-02T09:00", kind="DELETE")
    books.change(at="2026-07-03T09:00", kind="DELETE")
    books.change(at="2026-07-04T09:00", expiry_date="2027-01-01")
    books.change(at="2026-07-04T09:00")
    history = merges.certificate_version_history(spark, books.save(), out).orderBy(
        "version_no"
    )
    assert values(history, "expiry_date", "valid_from", "valid_to") == [
        (None, None, "2026-07-02T09:00:00"),
        (None, "2026-07-04T09:00:00", None),
    ]


class TestBackfill:
    @pytest.fixture
    def quarter(self, books):
        books.rate("0.05")
        for month in (1, 2, 3):
            books.sale(f"2025-0{month}-10", tax=month)
        return books

    def test_restart_skips_completed_months(self, spark, quarter, out, monkeypatch):
        data_dir = quarter.save()
        january_partition = Path(out, "findings.parquet", "period=2025-01")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                backfill, "_write_months", fail_after_calls(1, backfill._write_months)
            )
            backfill.monthly_findings_backfill(spark, data_dir, out, months_per_pass=1)
        assert backfill.read_completed_months(spark, out) == {"2025-01"}
        original_mtimes = snapshot_mtimes(january_partition)
        totals = backfill.monthly_findings_backfill(spark, data_dir, out)
        assert_matches_sql_definition(totals, data_dir, "monthly_findings_backfill")
        assert original_mtimes and snapshot_mtimes(january_partition) == original_mtimes

    def test_redo_overwrites_only_selected_month(self, spark, quarter, out):
        backfill.monthly_findings_backfill(spark, quarter.save(), out)
        quarter.rows["invoice_lines"].clear()
        quarter.line(2, tax=5)
        redo_options = {"first_month": "2025-02", "last_month": "2025-02", "redo": True}
        totals = backfill.monthly_findings_backfill(
            spark, quarter.save(), out, **redo_options
        )
        assert sorted(values(totals, "period", "under_amount")) == [
            ("2025-01", 4),
            ("2025-03", 2),
        ]
        assert len(backfill.read_completed_months(spark, out)) == 3
