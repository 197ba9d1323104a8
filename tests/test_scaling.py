"""Test query plan scalability: broadcast limits, skew joins, filter pushdown and column pruning."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from levyline import Ledger, queries
from levyline.operators import relational
from levyline.session import settings_applied
from levyline.sources import scratch
from tests.support import assert_matches_sql_definition

# Thresholds that make Spark plan the sample tables as if they were large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_skew_join_keys(df) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(df)))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    with settings_applied(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def lopsided(spark, sample_dir, as_if_large) -> Ledger:
    """Skew the sample ledger: half its rows share one invoice, product, customer and jurisdiction."""
    ledger = Ledger.open(spark, sample_dir("sf0.01"))

    def inject_skew(df, **hot_keys):
        is_even_id = F.col(df.columns[0]) % 2 == 0
        for name, value in hot_keys.items():
            df = df.withColumn(name, F.when(is_even_id, value).otherwise(F.col(name)))
        # AQE splits a skewed partition by map task, so the table needs multiple files.
        return scratch.stash(df.repartition(8), "lopsided")

    return ledger.replace(
        invoices=inject_skew(ledger.invoices, customer_id=1, jurisdiction_id=101),
        invoice_lines=inject_skew(
            ledger.invoice_lines, transaction_id=200_002, product_id=1
        ),
    )


def test_detail_uses_skew_join_for_every_hot_key(lopsided):
    join_keys = {"transaction_id", "product_id", "customer_id", "jurisdiction_id"}
    assert get_skew_join_keys(lopsided.detail) == join_keys


def test_certificate_join_handles_customer_skew(lopsided):
    assert get_skew_join_keys(lopsided.uncovered_invoices) == {"customer_id"}


@pytest.mark.parametrize(
    "query",
    [
        queries.transaction_detail,
        queries.calculate_sales_tax,
        queries.dashboard_subtotals,
        queries.exemption_certificate_audit,
        queries.exempt_invoice_support,
        queries.exemption_type_mismatches,
        queries.home_state_sourcing_errors,
        queries.rate_period_overlaps,
        queries.detail_tie_out,
    ],
)
def test_large_tables_use_equi_joins_without_broadcast(
    spark, awkward_dir, as_if_large, query
):
    result = query(spark, awkward_dir)
    assert not re.search(
        "Broadcast|Cartesian|EvalPython|ExistenceJoin", get_executed_plan(result)
    )
    assert_matches_sql_definition(result, awkward_dir, query.__name__)


def test_lookups_are_broadcast_only_when_known_to_be_small(spark, awkward_dir):
    ledger = Ledger.open(spark, awkward_dir)
    assert relational.is_small(ledger.with_state(ledger.tax_rates))
    assert not relational.is_small(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )


def test_scans_use_filter_pushdown_and_column_pruning(spark, awkward_dir, as_if_large):
    plan = get_executed_plan(queries.rate_change_impact(spark, awkward_dir))
    for pushed_filter in ("state_code,CA", "tax_category,TPP", "exemption_applied,0"):
        assert f"EqualTo({pushed_filter})" in plan
    assert "customer_name" not in plan and "product_name" not in plan


@pytest.mark.parametrize("query", [queries.stratified_audit_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, awkward_dir))
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.stash(spark.range(3), "test").inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_scratch_fallback_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_local_scratch_root(master)
