"""Streaming job that applies change events to the exemption certificates table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from levyline.functions.dates import DEFAULT_AS_OF
from levyline.operators.certificate_changes import (
    to_initial_upserts,
    latest_changes,
    filter_valid_changes,
)
from levyline.operators.certificates import certificate_register
from levyline.operators.merging import is_upsert
from levyline.schema import CERTIFICATE_CHANGES, EXEMPTION_CERTIFICATES
from levyline.sources.blocks import id_block
from levyline.sources.files import join_path, read_text, write_text
from levyline.sources.tables import COMPLETE, TaxTables
from levyline.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    cached,
    read_stream,
    run_stream,
    prepare_stream_folder,
)
from levyline.streaming.sink import StreamTable, make_aggregate_merge

LATEST_CHANGES = StreamTable(
    "latest_changes",
    CERTIFICATE_CHANGES.ddl,
    make_aggregate_merge(latest_changes),
    partial(id_block, "certificate_id"),
)
# The merge receives complete blocks of `LATEST_CHANGES`, so it can ignore the existing rows.
CERTIFICATES = StreamTable(
    "certificates",
    EXEMPTION_CERTIFICATES.ddl,
    lambda _, changes: changes.where(is_upsert()),
    LATEST_CHANGES.block,
)

# Existing certificates are loaded into the output tables before the stream's first batch (id 0).
BOOTSTRAP_BATCH_ID = -1
BOOTSTRAP_MARKER_FILE = "_OPENING"


def stream_certificate_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply certificate changes and return the register of exempt customers by jurisdiction.

    The latest change to each certificate is also saved. Deletes are retained there as tombstones,
    so that an older, late-arriving upsert cannot restore a deleted certificate.
    """
    folder = prepare_stream_folder(
        spark,
        data_dir,
        output_dir,
        "certificate-register",
        EXEMPTION_CERTIFICATES,
        pace,
    )

    def merge_changes(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            LATEST_CHANGES.add(batch, batch_id, folder)
            CERTIFICATES.add(LATEST_CHANGES.near(batch, folder), batch_id, folder)

    if read_text(spark, join_path(folder, BOOTSTRAP_MARKER_FILE)) != COMPLETE:
        initial_certificates = TaxTables.open(spark, data_dir).exemption_certificates
        merge_changes(to_initial_upserts(initial_certificates), BOOTSTRAP_BATCH_ID)
        write_text(spark, join_path(folder, BOOTSTRAP_MARKER_FILE), COMPLETE)
    changes = filter_valid_changes(
        read_stream(spark, data_dir, CERTIFICATE_CHANGES, pace)
    )
    run_stream(changes, folder, pace, merge_changes)
    return certificate_register(CERTIFICATES.read(spark, folder), as_of)
