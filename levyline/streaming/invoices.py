"""Streaming jobs over invoices and invoice lines.

Their aggregates (sum, min and max) are associative and commutative, so each batch is merged
into the existing rows and no state store is needed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import coalesce_zero
from levyline.functions.money import sum_money
from levyline.operators.coverage import HOLDER_KEY, filter_uncovered
from levyline.operators.ledger import Ledger, aggregate_invoice_lines
from levyline.operators.nexus import nexus_status
from levyline.schema import INVOICE_LINES, INVOICES
from levyline.sources.blocks import (
    block_size,
    collect_block_ids,
    id_block,
    read_blocks,
    overwrite_blocks,
)
from levyline.sources.scratch import create_scratch_folder, scratch_scope, stash
from levyline.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    cached,
    read_stream,
    run_stream,
    prepare_stream_folder,
)
from levyline.streaming.sink import StreamTable, make_aggregate_merge

HEADER_COLUMNS = ["invoice_no", "jurisdiction_id", "txn_date"]
FIRST_SALE_COLUMNS = ["first_sale", "first_transaction_id", "first_invoice_no"]


def _aggregate_by_holder(alerts: DataFrame) -> DataFrame:
    first_sale = F.min(F.struct(*FIRST_SALE_COLUMNS))
    return alerts.groupBy(*HOLDER_KEY).agg(
        F.sum("uncovered_invoices").alias("uncovered_invoices"),
        F.max("last_sale").alias("last_sale"),
        *[first_sale[name].alias(name) for name in FIRST_SALE_COLUMNS],
    )


def _aggregate_by_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("state_code", "txn_date").agg(
        sum_money("sales").alias("sales")
    )


def _aggregate_by_invoice(pieces: DataFrame) -> DataFrame:
    line_count = coalesce_zero(F.sum("line_count"))
    return pieces.groupBy("transaction_id").agg(
        F.when(F.max("invoice_no").isNull(), "NO_HEADER")
        .when(line_count == 0, "NO_LINES")
        .otherwise("COMPLETE")
        .alias("status"),
        *[F.max(name).alias(name) for name in HEADER_COLUMNS],
        line_count.alias("line_count"),
        sum_money("invoice_amount").alias("invoice_amount"),
        sum_money("tax_collected").alias("tax_collected"),
    )


EXEMPTION_ALERTS = StreamTable(
    "exemption_alerts",
    "customer_id bigint, jurisdiction_id bigint, uncovered_invoices bigint, first_sale date, "
    "last_sale date, first_invoice_no string, first_transaction_id bigint",
    make_aggregate_merge(_aggregate_by_holder),
    partial(id_block, "customer_id"),
)
DAILY_SALES = StreamTable(
    "daily_sales",
    "state_code string, txn_date date, sales decimal(18,2)",
    make_aggregate_merge(_aggregate_by_day),
)
NEXUS_STATUS = StreamTable(
    "nexus_status",
    "state_code string, nexus_sales_threshold decimal(18,2), total_sales decimal(18,2), "
    "nexus_trigger_date date, sales_at_crossing decimal(18,2)",
    lambda _, status: status,
)
ASSEMBLED_INVOICES = StreamTable(
    "assembled_invoices",
    "transaction_id bigint, status string, invoice_no string, jurisdiction_id bigint, "
    "txn_date date, line_count bigint, invoice_amount decimal(18,2), tax_collected decimal(18,2)",
    make_aggregate_merge(_aggregate_by_invoice),
    partial(id_block, "transaction_id"),
)


def stream_exemption_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track customers with exempt sales but no valid certificate, so that one can be requested."""
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "exemption-alerts", INVOICES, pace
    )
    exempt_invoices = read_stream(spark, data_dir, INVOICES, pace).where(
        tax.is_exempt_sale()
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = filter_uncovered(batch, coverage_intervals).select(
            *HOLDER_KEY,
            F.lit(1).alias("uncovered_invoices"),
            F.col("txn_date").alias("first_sale"),
            F.col("transaction_id").alias("first_transaction_id"),
            F.col("invoice_no").alias("first_invoice_no"),
            F.col("txn_date").alias("last_sale"),
        )
        with cached(_aggregate_by_holder(alerts)) as alerts_by_holder:
            EXEMPTION_ALERTS.add(alerts_by_holder, batch_id, folder)

    with scratch_scope():
        coverage_intervals = stash(
            Ledger.open(spark, data_dir).cover_spans, "cover-spans"
        )
        run_stream(exempt_invoices, folder, pace, write_alerts)
    return EXEMPTION_ALERTS.read(spark, folder).drop("first_transaction_id")


def stream_nexus_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each state's total sales and nexus trigger date as invoice lines arrive.

    A late-arriving line can make the date earlier, so sales are stored per state and day, and the
    status is recomputed from them after each batch. Invoice headers are partitioned into id blocks
    at startup, and each batch joins only against the blocks that its lines reference.
    """
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "nexus-monitor", INVOICES, pace
    )
    ledger = Ledger.open(spark, data_dir)
    headers = ledger.with_state(ledger.invoices).select(
        "transaction_id", "state_code", "txn_date"
    )
    partition_expr = id_block("transaction_id", block_size(spark, folder))

    def update_nexus_status(batch: DataFrame, batch_id: int) -> None:
        invoice_sales = aggregate_invoice_lines(batch).withColumnRenamed(
            "invoice_amount", "sales"
        )
        candidate_headers = read_blocks(
            spark,
            headers_path,
            headers.schema,
            collect_block_ids(batch, partition_expr),
        )
        DAILY_SALES.add(
            _aggregate_by_day(invoice_sales.join(candidate_headers, "transaction_id")),
            batch_id,
            folder,
        )
        status = nexus_status(DAILY_SALES.read(spark, folder), ledger.jurisdictions)
        NEXUS_STATUS.add(status, batch_id, folder)

    with scratch_scope():
        headers_path = create_scratch_folder(spark, "invoice-blocks")
        overwrite_blocks(headers, headers_path, partition_expr)
        run_stream(
            read_stream(spark, data_dir, INVOICE_LINES, pace),
            folder,
            pace,
            update_nexus_status,
        )
    return NEXUS_STATUS.read(spark, folder)


def stream_invoice_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Assemble invoices from the header and line streams, regardless of arrival order.

    A stream-stream join would hold every line in state and never emit an invoice missing its header
    or lines. Instead, each batch merges its partial aggregates into the invoice's existing row.
    """
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "invoice-assembly", INVOICES, pace
    )
    headers = read_stream(spark, data_dir, INVOICES, pace).select(
        "transaction_id", *HEADER_COLUMNS
    )
    lines = read_stream(spark, data_dir, INVOICE_LINES, pace).select(
        "transaction_id",
        F.lit(1).alias("line_count"),
        tax.line_amount().alias("invoice_amount"),
        "tax_collected",
    )

    def upsert_invoices(batch: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_by_invoice(batch)) as partial_invoices:
            ASSEMBLED_INVOICES.add(partial_invoices, batch_id, folder)

    run_stream(
        headers.unionByName(lines, allowMissingColumns=True),
        folder,
        pace,
        upsert_invoices,
    )
    return ASSEMBLED_INVOICES.read(spark, folder)
