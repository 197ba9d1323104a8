"""Jobs that merge inbound change logs into copies of the stored tables.

Each job saves the merged table under its original name with added audit columns, and writes
rejected changes to a quarantine table in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyline.operators import (
    amended_returns,
    billing_feed,
    certificate_changes,
    rate_notices,
)
from levyline.operators.ledger import Ledger
from levyline.operators.merging import get_quarantined_changes, usable
from levyline.operators.remittance import period_totals
from levyline.schema import INVOICE_LINES
from levyline.sizing import sized_job
from levyline.sources.scratch import scratch_scope
from levyline.sources.tables import (
    resolve_output_folder,
    replacing,
    save_table,
    save_tables,
)


@sized_job
def merge_billing_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and voided lines into the invoice tables. Returns the merged lines."""
    ledger = Ledger.open(spark, data_dir)
    with scratch_scope():
        saved_tables = _overwrite_tables(
            spark,
            resolve_output_folder(spark, data_dir, output_dir, "billing-merge"),
            invoice_lines=billing_feed.merged_lines(ledger),
            invoices=billing_feed.merged_invoices(ledger),
            quarantined_events=get_quarantined_changes(
                billing_feed.validate_events(ledger.billing_feed)
            ),
        )
    header_cols = ["jurisdiction_id", "txn_date", "exemption_applied"]
    return (
        saved_tables["invoice_lines"]
        .join(
            saved_tables["invoices"].select("transaction_id", *header_cols),
            "transaction_id",
            "left",
        )
        .select(*INVOICE_LINES.columns, *header_cols, "origin")
    )


def refresh_period_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly totals, update them from the billing feed and report which returns to amend.

    Baseline totals are saved separately from the updated totals, so reapplying the feed starts
    from the same baseline and does not double count.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "period-totals")
    ledger = Ledger.open(spark, data_dir)
    with replacing(spark, folder):
        baseline_totals = save_table(
            period_totals(ledger.invoice_totals), folder, "stored_period_totals"
        )
        updated_totals = billing_feed.update_period_totals(baseline_totals, ledger)
        saved_totals = save_table(updated_totals, folder, "period_totals")
    return billing_feed.periods_to_amend(baseline_totals, saved_totals, ledger)


def merge_certificate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply logged certificate inserts, updates and deletes. Returns the merged certificates."""
    ledger = Ledger.open(spark, data_dir)
    validated_changes = certificate_changes.validate_changes(ledger.certificate_changes)
    return _overwrite_tables(
        spark,
        resolve_output_folder(spark, data_dir, output_dir, "certificate-merge"),
        exemption_certificates=certificate_changes.apply_certificate_changes(ledger),
        quarantined_changes=get_quarantined_changes(validated_changes),
    )["exemption_certificates"]


def certificate_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every certificate version with the period it was current, as an audit trail."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "certificate-history")
    versions = certificate_changes.certificate_versions(Ledger.open(spark, data_dir))
    return _overwrite_tables(spark, folder, certificate_history=versions)[
        "certificate_history"
    ]


def merge_rate_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge rate notices into the effective-dated rate table. Returns the merged rates."""
    ledger = Ledger.open(spark, data_dir)
    return _overwrite_tables(
        spark,
        resolve_output_folder(spark, data_dir, output_dir, "rate-merge"),
        tax_rates=rate_notices.build_merged_rates(ledger),
        quarantined_notices=get_quarantined_changes(
            rate_notices.validate_notices(ledger)
        ),
    )["tax_rates"]


def upsert_amended_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged tax returns by jurisdiction and month. Returns the merged table."""
    ledger = Ledger.open(spark, data_dir)
    records = amended_returns.staged_returns(ledger)
    validated_submissions = amended_returns.validate_submissions(
        records, ledger.jurisdictions
    )
    return _overwrite_tables(
        spark,
        resolve_output_folder(spark, data_dir, output_dir, "return-merge"),
        tax_returns=amended_returns.upsert_returns(
            ledger.tax_returns, usable(validated_submissions)
        ),
        quarantined_returns=get_quarantined_changes(validated_submissions),
    )["tax_returns"]


def _overwrite_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    with replacing(spark, folder):
        return save_tables(spark, tables, folder)
