"""Resumable backfill of tax collection findings by month, with selective reprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from levyline.functions.columns import any_of
from levyline.functions.dates import month_label, month_start
from levyline.functions.money import sum_money
from levyline.operators.determination import wrongly_taxed_lines
from levyline.operators.ledger import Ledger
from levyline.sizing import sized_job
from levyline.sources.files import join_path, list_folder, read_text, write_text
from levyline.sources.tables import (
    create_empty_table,
    resolve_output_folder,
    read_table,
    get_table_path,
)

ARCHIVE_TABLE = "findings"
PROGRESS_FILE = "_COMPLETE_MONTHS"


@sized_job
def monthly_findings_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    redo: bool = False,
    months_per_pass: int = 24,
) -> DataFrame:
    """Backfill findings for pending months and return the archive's monthly totals.

    Months use the YYYY-MM format, and both range bounds are optional. With `redo`, completed
    months in the range are also overwritten. A month is marked complete only after its batch is
    written, so an interruption loses at most one batch and a restart creates no duplicates.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "findings-archive")
    ledger = Ledger.open(spark, data_dir)
    schema = _build_findings(ledger).schema
    month_bounds = _collect_month_bounds(ledger)
    completed_months = read_completed_months(spark, folder)
    archived_months = _list_archived_months(spark, folder)
    pending_months = [
        month
        for month in sorted(month_bounds.keys() | archived_months)
        if (first_month or month) <= month <= (last_month or month)
        and (redo or month not in completed_months)
    ]
    completed_months -= set(pending_months)
    _record_progress(spark, folder, completed_months)

    for start in range(0, len(pending_months), months_per_pass):
        batch = pending_months[start : start + months_per_pass]
        # Dynamic partition overwrite skips months with no findings, so clear existing ones first.
        for month in archived_months.intersection(batch):
            empty_df = create_empty_table(spark, schema).drop("period")
            empty_df.write.mode("overwrite").parquet(_get_month_path(folder, month))
        if batch_bounds := [
            month_bounds[month] for month in batch if month in month_bounds
        ]:
            _write_months(
                _build_findings(_filter_ledger_by_months(ledger, batch_bounds)), folder
            )
        completed_months.update(batch)
        _record_progress(spark, folder, completed_months)

    if not _list_archived_months(spark, folder):
        return _aggregate_monthly_totals(create_empty_table(spark, schema))
    return _aggregate_monthly_totals(read_table(spark, folder, ARCHIVE_TABLE, schema))


def read_completed_months(spark: SparkSession, folder: str) -> set[str]:
    """Return the months whose findings are fully archived in `folder`."""
    return set((read_text(spark, join_path(folder, PROGRESS_FILE)) or "").split())


def _record_progress(spark: SparkSession, folder: str, complete: set[str]) -> None:
    write_text(spark, join_path(folder, PROGRESS_FILE), "\n".join(sorted(complete)))


def _list_archived_months(spark: SparkSession, folder: str) -> set[str]:
    partitions = list_folder(spark, get_table_path(folder, ARCHIVE_TABLE))
    return {
        name.removeprefix("period=")
        for name in partitions
        if name.startswith("period=")
    }


def _get_month_path(folder: str, month: str) -> str:
    return join_path(get_table_path(folder, ARCHIVE_TABLE), f"period={month}")


def _collect_month_bounds(ledger: Ledger) -> dict[str, Row]:
    """Collect one row per calendar month with its start date and invoice id range."""
    bounds_df = (
        ledger.invoices.groupBy(month_start("txn_date").alias("month"))
        .agg(
            F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")
        )
        .withColumn("period", month_label("month"))
    )
    return {bounds.period: bounds for bounds in bounds_df.collect()}


def _filter_ledger_by_months(ledger: Ledger, month_bounds: Sequence[Row]) -> Ledger:
    """Filter the ledger by month. Lines have no date, so an id range enables file skipping."""
    in_id_range = F.col("transaction_id").between(
        min(bounds.low for bounds in month_bounds),
        max(bounds.high for bounds in month_bounds),
    )
    in_months = any_of(
        F.col("txn_date").between(bounds.month, F.last_day(F.lit(bounds.month)))
        for bounds in month_bounds
    )
    return ledger.replace(
        invoices=ledger.invoices.where(in_id_range & in_months),
        invoice_lines=ledger.invoice_lines.where(in_id_range),
    )


def _build_findings(ledger: Ledger) -> DataFrame:
    return wrongly_taxed_lines(ledger.detail).select(
        "line_id",
        "invoice_no",
        "txn_date",
        "state_code",
        "sku",
        "line_amount",
        "expected_tax",
        "tax_collected",
        "variance",
        "finding",
        month_label("txn_date").alias("period"),
    )


def _write_months(findings: DataFrame, folder: str) -> None:
    # Rebalancing writes each small month as one file and splits large months across tasks.
    writer = findings.hint("rebalance", "period").write.partitionBy("period")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        get_table_path(folder, ARCHIVE_TABLE)
    )


def _aggregate_monthly_totals(findings: DataFrame) -> DataFrame:
    is_under_collected = F.col("variance") > 0
    return findings.groupBy("period").agg(
        F.count_if(is_under_collected).alias("under_rows"),
        F.count_if(~is_under_collected).alias("over_rows"),
        sum_money("variance", where=is_under_collected).alias("under_amount"),
        sum_money(-F.col("variance"), where=~is_under_collected).alias("over_amount"),
    )
