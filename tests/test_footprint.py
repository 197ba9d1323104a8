"""Test that task counts scale with input size and that jobs minimize shuffle and output size."""

import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from levyline import Ledger, queries, sizing
from levyline.operators import billing_feed, relational
from levyline.plans import drilldown
from levyline.session import settings_applied
from levyline.sources.tables import save_table
from tests.support import assert_matches_sql_definition, to_multiset, values


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)


@contextmanager
def task_counts(spark, tag: str):
    """Yield a list populated on exit with the completed task count of each stage in the block."""
    sc, counts = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", tag)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(tag)):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        counts += [stage.numCompletedTasks for stage in stages]


def assert_partitioned_by_size(spark, data_dir: str, query) -> None:
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_conf = spark.conf.getAll
        with task_counts(spark, query.__name__) as counts:
            assert_matches_sql_definition(
                query(spark, data_dir), data_dir, query.__name__
            )
        assert spark.conf.getAll == original_conf
    assert sum(count > 1 for count in counts) >= 2


def test_partition_count_scales_with_table_size(spark, tmp_path, tiny_tasks):
    def compute_settings(size_bytes: int) -> dict[str, str]:
        # Dummy content is enough because only the file size is read.
        (tmp_path / "invoice_lines.parquet").write_bytes(bytes(size_bytes))
        return sizing.compute_task_settings(spark, str(tmp_path))

    assert compute_settings(4096) == {}
    assert compute_settings(40_960)[sizing.PARTITIONS_SETTING] == "30"
    assert compute_settings(409_600)[sizing.PARTITIONS_SETTING] == "300"
    fine_grained_conf = dict.fromkeys(sizing.SIZE_SETTINGS, "1024") | {
        sizing.PARTITIONS_SETTING: "999"
    }
    with settings_applied(spark, fine_grained_conf):
        assert compute_settings(409_600) == fine_grained_conf


def test_unique_key_check_is_partitioned_by_size(spark, awkward_dir, tiny_tasks):
    assert_partitioned_by_size(spark, awkward_dir, queries.check_unique_keys)


def test_dashboard_subtotals_are_partitioned_by_size(spark, awkward_dir, tiny_tasks):
    assert_partitioned_by_size(spark, awkward_dir, queries.dashboard_subtotals)


def test_missing_rate_lines_are_partitioned_by_size_and_sorted(
    spark, awkward_dir, tiny_tasks
):
    assert_partitioned_by_size(spark, awkward_dir, queries.missing_rate_lines)
    keys = values(
        queries.missing_rate_lines(spark, awkward_dir), "state_code", "txn_date"
    )
    assert len(keys) > 1 and keys == sorted(keys)


def get_shuffles(df, capsys) -> list[tuple[set[str], str]]:
    """Return the input columns and partitioning scheme of each shuffle in the physical plan."""
    df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput.*: (.*)\nArguments: (\w+)", capsys.readouterr().out
    )
    return [
        (set(re.findall(r"(\w+)#", columns)), scheme) for columns, scheme in exchanges
    ]


def get_sorted_columns(df, capsys) -> set[str]:
    (columns,) = [
        names
        for names, scheme in get_shuffles(df, capsys)
        if scheme == "rangepartitioning"
    ]
    return columns


def test_large_feed_is_merged_and_sorted_in_one_shuffle(
    spark, books, monkeypatch, capsys
):
    for invoice_id in (1, 1, 2, None, None):
        books.line(invoice_id)
        books.redeliver("invoice_lines")
    books.invoice()
    books.event(line=1)
    books.event(line=3, kind="VOID")
    books.event(line=4, transaction_id=7)
    books.event(line=9)
    ledger = books.ledger(spark)
    merge_fns = (billing_feed.merged_lines, billing_feed.merged_invoices)
    expected = [to_multiset(merge(ledger)) for merge in merge_fns]

    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines, invoices = (merge(ledger) for merge in merge_fns)
        shuffles = get_shuffles(lines.orderBy("transaction_id", "line_id"), capsys)
    # The upserts are hash-partitioned by key, then all rows are range-partitioned.
    full_row_shuffles = [
        scheme for columns, scheme in shuffles if "unit_price" in columns
    ]
    assert full_row_shuffles == ["hashpartitioning", "rangepartitioning"]
    assert [to_multiset(lines), to_multiset(invoices)] == expected


def test_saved_tables_use_zstd_compression(spark, awkward_dir, out):
    save_table(Ledger.open(spark, awkward_dir).invoice_lines, out, "invoice_lines")
    footers = map(pq.read_metadata, Path(out).rglob("part-*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_drilldown_store_uses_zstd_and_finds_lines_with_null_invoice_id(
    spark, books, out
):
    books.sale()
    books.line(None, product_id=7)
    drilldown.ledger_drilldown(spark, books.save(), out)
    assert values(drilldown.look_up_ledger(spark, out, "product_id", 7), "line_id") == [
        2
    ]
    assert values(
        drilldown.look_up_ledger(spark, out, "jurisdiction_id", 1), "line_id"
    ) == [1]
    footers = map(pq.read_metadata, Path(out).rglob("part-*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
