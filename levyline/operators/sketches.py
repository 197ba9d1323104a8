"""Approximate aggregations using mergeable sketches: single pass, fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.dates import month_label, month_start
from levyline.operators.determination import wrongly_taxed_lines
from levyline.operators.ledger import Ledger
from levyline.operators.sales import ALL

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
DISTINCT_PRECISION = 15
# Limits a quantile's rank error to 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, a product's count error is below 0.04 percent of all findings.
MAX_TRACKED_PRODUCTS = 10_000


def approx_distinct_buyers(ledger: Ledger) -> DataFrame:
    """Estimate distinct buyers and exempt buyers per state, by month and all-time (period ALL)."""
    exempt_buyer = F.when(tax.is_exempt_sale(), F.col("customer_id"))
    monthly_sketches = (
        ledger.with_state(ledger.invoices)
        .groupBy("state_code", month_start("txn_date").alias("month"))
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("buyers"),
            F.hll_sketch_agg(exempt_buyer, DISTINCT_PRECISION).alias("exempt_buyers"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month_label("month"), F.lit(ALL)))
        )
        .groupBy("state_code", "period")
        .agg(
            F.sum("invoices").alias("num_invoices"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("exempt_buyers")).alias(
                "exempt_buyers"
            ),
        )
    )


def approx_invoice_quantiles(ledger: Ledger) -> DataFrame:
    """Estimate invoice amount quantiles by state and exemption status."""
    estimates = F.percentile_approx(
        "invoice_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return ledger.state_invoices.groupBy("state_code", "exemption_applied").agg(
        F.count("*").alias("num_invoices"),
        F.min("invoice_amount").alias("min_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("invoice_amount").alias("max_amount"),
    )


def approx_frequent_finding_products(
    ledger: Ledger, min_share: float = 0.0015
) -> DataFrame:
    """Return products estimated to account for at least `min_share` of incorrectly taxed lines."""
    top_products = F.call_function(
        "approx_top_k",
        "product_id",
        F.lit(MAX_TRACKED_PRODUCTS),
        F.lit(MAX_TRACKED_PRODUCTS),
    )
    estimates = (
        wrongly_taxed_lines(ledger.detail)
        .agg(top_products.alias("frequent"), F.count("*").alias("total_findings"))
        .select(
            F.inline("frequent").alias("product_id", "estimated_findings"),
            "total_findings",
        )
        .where(F.col("estimated_findings") >= F.col("total_findings") * min_share)
    )
    return ledger.with_product(estimates).select(
        "product_id", "sku", "estimated_findings", "total_findings"
    )
