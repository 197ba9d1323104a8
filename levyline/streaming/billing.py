"""Streaming jobs over the billing feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.money import sum_money
from levyline.operators.admission import ACCEPTED
from levyline.operators.billing_feed import (
    EVENT_ORDER,
    latest_per_line,
    negate_totals,
    net_totals,
    validate_events,
    filter_valid_events,
)
from levyline.operators.determination import wrongly_taxed_lines
from levyline.operators.ledger import Ledger, join_rates
from levyline.operators.merging import is_upsert, usable
from levyline.operators.remittance import period_totals
from levyline.schema import BILLING_FEED
from levyline.sources.blocks import id_block
from levyline.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    cached,
    read_stream,
    run_stream,
    prepare_stream_folder,
)
from levyline.streaming.sink import (
    StreamTable,
    make_append_merge,
    make_aggregate_merge,
    deduplicate_new_rows,
)


def _define_event_table(name: str, schema: str) -> StreamTable:
    """Define an append-only table deduplicated on `event_id`.

    A redelivered event maps to the same block as the original, so no state store is needed.
    """
    return StreamTable(
        name, schema, make_append_merge("event_id"), partial(id_block, "event_id")
    )


def _aggregate_by_hour(activity: DataFrame) -> DataFrame:
    return activity.groupBy("state_code", "hour_start").agg(
        *[F.sum(name).alias(name) for name in ("upserts", "voids")],
        *[sum_money(name).alias(name) for name in ("posted_sales", "posted_tax")],
    )


def _apply_liability_changes(liability: DataFrame, changes: DataFrame) -> DataFrame:
    totals = liability.withColumnRenamed("live_lines", "line_count").unionByName(
        changes
    )
    return net_totals(totals).withColumnRenamed("line_count", "live_lines")


ACCEPTED_EVENTS = _define_event_table("accepted_events", BILLING_FEED.ddl)
QUARANTINED_EVENTS = _define_event_table(
    "quarantined_events", f"{BILLING_FEED.ddl}, reason string"
)
COUNTED_EVENTS = _define_event_table("counted_events", "event_id bigint")
COLLECTION_ALERTS = _define_event_table(
    "collection_alerts",
    "event_id bigint, rate_id bigint, invoice_no string, state_code string, "
    "expected_tax decimal(18,2), tax_collected decimal(18,2), variance decimal(18,2), "
    "finding string",
)
HOURLY_TOTALS = StreamTable(
    "hourly_totals",
    "state_code string, hour_start timestamp_ntz, upserts bigint, voids bigint, "
    "posted_sales decimal(18,2), posted_tax decimal(18,2)",
    make_aggregate_merge(_aggregate_by_hour),
    lambda _: F.year("hour_start") * 100 + F.month("hour_start"),
)
LATEST_EVENTS = StreamTable(
    "standing_events",
    "line_id bigint, posted_at timestamp_ntz, event_id bigint, change_type string, "
    "jurisdiction_id bigint, txn_date date, line_amount decimal(18,2), tax_collected decimal(18,2)",
    make_aggregate_merge(latest_per_line),
    partial(id_block, "line_id"),
)
PERIOD_LIABILITY = StreamTable(
    "period_liability",
    "jurisdiction_id bigint, yr int, mo int, live_lines bigint, sales decimal(18,2), "
    "tax_collected decimal(18,2)",
    _apply_liability_changes,
)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each billing event exactly once as accepted or quarantined, and return all outcomes."""
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "feed-ingest", BILLING_FEED, pace
    )
    feed = read_stream(spark, data_dir, BILLING_FEED, pace)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            ACCEPTED_EVENTS.add(usable(batch), batch_id, folder)
            QUARANTINED_EVENTS.add(
                batch.where(F.col("reason").isNotNull()), batch_id, folder
            )

    run_stream(validate_events(feed), folder, pace, ingest_batch)
    ingested_events = ACCEPTED_EVENTS.read(spark, folder).unionByName(
        QUARANTINED_EVENTS.read(spark, folder), allowMissingColumns=True
    )
    is_accepted = F.col("reason").isNull()
    posted_date = F.col("posted_at").cast("date")
    return ingested_events.select(
        "event_id",
        F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome"),
        "line_id",
        posted_date.alias("posted_date"),
        F.when(is_accepted, F.datediff(posted_date, "txn_date")).alias("days_late"),
        F.when(is_accepted, tax.line_amount()).alias("line_amount"),
    )


def stream_collection_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per new or corrected line with incorrect tax. Alerts are never retracted."""
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "collection-alerts", BILLING_FEED, pace
    )
    ledger = Ledger.open(spark, data_dir)
    upserts = filter_valid_events(
        read_stream(spark, data_dir, BILLING_FEED, pace)
    ).where(is_upsert())
    lines = upserts.select(
        "event_id",
        "invoice_no",
        "jurisdiction_id",
        "txn_date",
        "exemption_applied",
        "product_id",
        tax.line_amount().alias("line_amount"),
        "tax_collected",
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        lines_with_rates = join_rates(
            ledger.with_product(ledger.with_state(batch)), ledger.tax_rates
        )
        with cached(
            wrongly_taxed_lines(lines_with_rates).to(COLLECTION_ALERTS.struct)
        ) as alerts:
            COLLECTION_ALERTS.add(alerts, batch_id, folder)

    run_stream(lines, folder, pace, write_alerts)
    return COLLECTION_ALERTS.read(spark, folder)


def stream_hourly_tax_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain event counts, posted sales and posted tax per state and clock hour.

    The totals measure activity: a correction counts in full and a void subtracts nothing.
    """
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "hourly-totals", BILLING_FEED, pace
    )
    events = filter_valid_events(
        read_stream(spark, data_dir, BILLING_FEED, pace)
    ).select(
        "event_id",
        "jurisdiction_id",
        F.window("posted_at", "1 hour")["start"].alias("hour_start"),
        is_upsert().cast("bigint").alias("upserts"),
        (~is_upsert()).cast("bigint").alias("voids"),
        F.when(is_upsert(), tax.line_amount()).alias("posted_sales"),
        F.when(is_upsert(), F.col("tax_collected")).alias("posted_tax"),
    )
    ledger = Ledger.open(spark, data_dir)

    def update_hourly_totals(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_events = deduplicate_new_rows(
                batch, COUNTED_EVENTS.near(batch, folder), "event_id"
            )
            # Write the totals first: deduplication depends on the ids saved before this batch.
            with cached(
                _aggregate_by_hour(ledger.with_state(new_events))
            ) as hourly_totals:
                HOURLY_TOTALS.add(hourly_totals, batch_id, folder)
            COUNTED_EVENTS.add(batch.select("event_id"), batch_id, folder)

    run_stream(events, folder, pace, update_hourly_totals)
    return HOURLY_TOTALS.read(spark, folder)


def stream_period_liability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the feed's live line count, sales and tax per jurisdiction and month.

    Only the latest event per line counts. Each batch subtracts the previous totals of the lines
    it affects and adds their new totals, so unaffected lines are not reaggregated.
    """
    folder = prepare_stream_folder(
        spark, data_dir, output_dir, "period-liability", BILLING_FEED, pace
    )
    events = filter_valid_events(
        read_stream(spark, data_dir, BILLING_FEED, pace)
    ).select(
        "line_id",
        *EVENT_ORDER,
        "change_type",
        "jurisdiction_id",
        "txn_date",
        tax.line_amount().alias("line_amount"),
        "tax_collected",
    )

    def update_liability(batch: DataFrame, batch_id: int) -> None:
        with cached(latest_per_line(batch)) as incoming_events:
            existing_events = LATEST_EVENTS.near(incoming_events, folder)
            # Write the totals first: they depend on the latest events saved before this batch.
            with cached(
                existing_events.join(incoming_events, "line_id", "left_semi")
            ) as previous_events:
                latest_events = latest_per_line(
                    previous_events.unionByName(incoming_events)
                )
                changes = _compute_live_totals(latest_events).unionByName(
                    negate_totals(_compute_live_totals(previous_events))
                )
                PERIOD_LIABILITY.add(changes, batch_id, folder)
            LATEST_EVENTS.add(incoming_events, batch_id, folder)

    run_stream(events, folder, pace, update_liability)
    return PERIOD_LIABILITY.read(spark, folder)


def _compute_live_totals(latest_events: DataFrame) -> DataFrame:
    invoice_columns = {"line_count": F.lit(1), "invoice_amount": F.col("line_amount")}
    return period_totals(latest_events.where(is_upsert()).withColumns(invoice_columns))
