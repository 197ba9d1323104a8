"""Streams reach their defined result however the input is split, delayed or interrupted."""

import os
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from levyline.sources import blocks
from levyline.streaming import billing, certificates, invoices
from levyline.streaming.runtime import Pace
from levyline.streaming.sink import (
    StreamTable,
    make_aggregate_merge,
    deduplicate_new_rows,
)
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    run_sql_definition,
    read_saved_table,
    values,
)

STREAMED_TABLES = {
    billing.stream_feed_ingest: ["billing_feed"],
    billing.stream_collection_alerts: ["billing_feed"],
    billing.stream_hourly_tax_totals: ["billing_feed"],
    billing.stream_period_liability: ["billing_feed"],
    invoices.stream_exemption_alerts: ["invoices"],
    invoices.stream_nexus_monitor: ["invoice_lines"],
    invoices.stream_invoice_assembly: ["invoices", "invoice_lines"],
    certificates.stream_certificate_register: ["certificate_changes"],
}
NUM_DELIVERIES = 4

# The table that a dashboard reads, and the definition of its rows.
PUBLISHED_TABLES = {
    billing.stream_collection_alerts: ("collection_alerts", "stream_collection_alerts"),
    billing.stream_hourly_tax_totals: ("hourly_totals", "stream_hourly_tax_totals"),
    billing.stream_period_liability: ("period_liability", "stream_period_liability"),
    invoices.stream_exemption_alerts: ("exemption_alerts", "stream_exemption_alerts"),
    invoices.stream_nexus_monitor: ("nexus_status", "stream_nexus_monitor"),
    invoices.stream_invoice_assembly: ("assembled_invoices", "stream_invoice_assembly"),
    certificates.stream_certificate_register: (
        "certificates",
        "merge_certificate_changes",
    ),
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_split_late_and_interrupted_input(
    spark, awkward_dir, tmp_path, out, monkeypatch, job
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for path in Path(awkward_dir).iterdir():
        if path.stem in STREAMED_TABLES[job]:
            (inbox / path.name).mkdir()
        else:
            (inbox / path.name).symlink_to(path)

    def deliver(number: int, age_days: int = 0) -> None:
        for name in STREAMED_TABLES[job]:
            rows = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            path = inbox / f"{name}.parquet" / f"{number}.parquet"
            pq.write_table(rows[number::NUM_DELIVERIES], path)
            written = path.stat().st_mtime - age_days * 86_400
            os.utime(path, (written, written))

    deliver(0)
    job(spark, str(inbox), out, Pace(ids_per_block=64))

    add = StreamTable.add

    def add_then_stop(*args):
        add(*args)
        raise InterruptedError

    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTable, "add", add_then_stop)
        job(spark, str(inbox), out)

    deliver(2)
    deliver(3, age_days=400)
    result = job(spark, str(inbox), out, Pace(files_per_batch=1))
    assert_matches_sql_definition(result, awkward_dir, job.__name__)

    if job in PUBLISHED_TABLES:
        name, definition = PUBLISHED_TABLES[job]
        expected = run_sql_definition(awkward_dir, definition)
        expected = expected.select(
            [title for title in expected.column_names if title != "origin"]
        )
        assert to_multiset(
            read_saved_table(spark, out, name).select(*expected.column_names)
        ) == to_multiset(expected)
        plain = duckdb.read_parquet(
            f"{out}/{name}.parquet/**/*.parquet"
        ).to_arrow_table()
        assert to_multiset(plain.select(expected.column_names)) == to_multiset(expected)


def test_an_older_event_arriving_later_does_not_undo_a_void(spark, books, out):
    books.event(at="2026-07-02T09:00", kind="VOID")
    books.event(at="2026-07-01T09:00")
    feed = pq.read_table(Path(books.save(), "billing_feed.parquet"))
    inbox = books.folder / "inbox" / "billing_feed.parquet"
    inbox.mkdir(parents=True)
    for number in (0, 1):
        pq.write_table(feed[number : number + 1], inbox / f"{number}.parquet")
        assert billing.stream_period_liability(spark, str(inbox.parent), out).isEmpty()


def test_two_streams_cannot_share_a_checkpoint(spark, books, out):
    invoices.stream_invoice_assembly(spark, books.save(), out)
    with pytest.raises(ValueError, match="earlier output of this job"):
        invoices.stream_exemption_alerts(spark, str(books.folder), out)


def net_per_id(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount")).where("amount <> 0")


class TestStreamTable:
    table = StreamTable(
        "balances",
        "id bigint, amount bigint",
        make_aggregate_merge(net_per_id),
        partial(blocks.id_block, "id"),
    )
    block_size = blocks.MIN_IDS_PER_BLOCK

    def rows(self, spark, *entries):
        return spark.sql(f"VALUES {', '.join(map(str, entries))}").toDF("id", "amount")

    def test_replays_count_once_and_an_emptied_block_is_cleared(self, spark, out):
        assert self.table.read(spark, out).isEmpty()
        far = 5 * self.block_size
        batches = [[(1, 1), (far, 7)], [(1, 10)], [(far, -7)]]
        for batch_id in (0, 1, 1, 2, 2):
            self.table.add(self.rows(spark, *batches[batch_id]), batch_id, out)
        assert values(read_saved_table(spark, out, "balances"), "id", "amount") == [
            (1, 11)
        ]

    def test_a_stop_that_loses_a_block_midway_is_repaired(
        self, spark, out, monkeypatch
    ):
        def lose_block(table, staged, touched, folder):
            blocks.truncate_blocks(
                spark, f"{folder}/balances.parquet", table.struct, touched
            )
            raise InterruptedError

        self.table.add(self.rows(spark, (1, 1), (2, 2)), 0, out)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StreamTable, "_publish", lose_block)
            self.table.add(self.rows(spark, (1, 10)), 1, out)
        self.table.add(self.rows(spark, (1, 10)), 1, out)
        assert sorted(values(self.table.read(spark, out))) == [(1, 11), (2, 2)]

    @pytest.mark.parametrize("history_blocks", [3, 30])
    def test_one_very_old_id_costs_one_block_however_long_the_history(
        self, spark, out, history_blocks
    ):
        history = spark.range(history_blocks * self.block_size).withColumn(
            "amount", F.lit(1)
        )
        self.table.add(history, 0, out)
        late = self.rows(spark, (0, 1), (history_blocks * self.block_size - 1, 1))
        assert self.table.near(late, out).count() == 2 * self.block_size
        assert len(self.table.near(late, out).inputFiles()) == 2

        files = set(Path(out, "balances.parquet").rglob("*.parquet"))
        folders = set(Path(out).rglob("*/"))
        for batch_id in (1, 2):
            self.table.add(late, batch_id, out)
        assert len(set(Path(out, "balances.parquet").rglob("*.parquet")) ^ files) == 4
        assert set(Path(out).rglob("*/")) == folders

    def test_a_flood_of_one_event_is_thinned_out_before_any_shuffle(self, spark):
        flood = spark.range(0, 10_000, numPartitions=4).select(
            (F.col("id") % 2).alias("id")
        )
        fresh = deduplicate_new_rows(flood, spark.range(1), "id")
        assert values(fresh, "id") == [1]
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan.rpartition("Exchange hashpartitioning")[2]
