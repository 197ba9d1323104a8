"""Ingestion jobs for staged JSON inserts and CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyline.operators.admission import validate_staged_rows
from levyline.operators.completeness import invoice_register
from levyline.plans.store import save_store
from levyline.sources.extracts import load_for_saving
from levyline.sources.tables import (
    TaxTables,
    resolve_output_folder,
    replacing,
    save_tables,
)


def load_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a copy of the stored tables with the valid staged inserts appended.

    Rejected records go to `quarantined_records` with their payload and rejection reason. Returns
    the load outcome of every record.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "staged-load")
    tables = TaxTables.open(spark, data_dir)
    validation = validate_staged_rows(tables)
    outputs = {
        "load_outcomes": validation.records.select(
            "record_id", "target_table", "outcome"
        ),
        "quarantined_records": validation.rejected,
        **validation.appended_to(tables),
    }
    with replacing(spark, folder):
        return save_tables(spark, outputs, folder)["load_outcomes"]


def load_csv_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight tables from the CSV extracts in `data_dir` and save them as a store.

    Every value is parsed during ingestion, so a malformed value fails the load. Returns the
    invoice register for reconciliation against the source system.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "store")
    return invoice_register(save_store(load_for_saving(spark, data_dir, "csv"), folder))
