"""Deterministic audit sampling.

Randomness comes from a seeded hash of the invoice id rather than a random number generator, so
samples do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import coalesce_zero
from levyline.functions.money import (
    round_to_cents,
    integer_divide,
    sum_and_round,
    sum_money,
)
from levyline.operators.coverage import mark_covered
from levyline.operators.exposure import UNDER_COLLECTED_TAX, UNSUPPORTED_EXEMPTIONS
from levyline.operators.ledger import Ledger
from levyline.operators.ordering import (
    RunningSum,
    sort_with_measures,
    with_cumulative_frame,
)
from levyline.sources.scratch import stash

# Inclusive lower bounds on invoice amount for the MEDIUM and LARGE size bands.
MEDIUM_INVOICE_THRESHOLD = 500
LARGE_INVOICE_THRESHOLD = 5000

# Line ids are unique, so a block of 2**10 ids holds at most that many lines.
LINE_BLOCK_BITS = 10

BANDS_PER_DOUBLING = 16


def stratified_audit_sample(
    ledger: Ledger, per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of invoices from each (state, size band) stratum.

    `weight` is the sampling weight: the number of invoices each sampled invoice represents.
    """
    stratum_cols = ["state_code", "size_band"]
    invoices = ledger.state_invoices.select(
        "transaction_id",
        "state_code",
        F.when(F.col("invoice_amount") < MEDIUM_INVOICE_THRESHOLD, "SMALL")
        .when(F.col("invoice_amount") < LARGE_INVOICE_THRESHOLD, "MEDIUM")
        .otherwise("LARGE")
        .alias("size_band"),
        "invoice_amount",
    )
    stratum_sizes = invoices.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    # Spark applies the rank limit in each task before the shuffle, so large strata cause no skew.
    sampling_window = Window.partitionBy(*stratum_cols).orderBy(
        _compute_sampling_hash(seed), "transaction_id"
    )
    return (
        invoices.withColumn("draw", F.row_number().over(sampling_window))
        .where(F.col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(
            *invoices.columns,
            "stratum_size",
            (F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))).alias(
                "weight"
            ),
        )
    )


def monetary_unit_sample(ledger: Ledger, points: int = 1000) -> DataFrame:
    """Sample lines at fixed intervals of cumulative sales, ordered by `line_id`.

    Selection points are the interval midpoints, and `hits` counts the points within a line.
    To avoid a global sort of the lines, running totals over id blocks identify the blocks that
    contain a selection point, and only those are processed at line level.
    """
    lines = ledger.invoice_lines.select(
        "line_id",
        "transaction_id",
        tax.line_amount().alias("line_amount"),
        F.shiftright("line_id", LINE_BLOCK_BITS).alias("block"),
    ).where(F.col("line_amount") > 0)

    def count_points_in_range(end: Column, length: Column) -> Column:
        def count_points_up_to(amount: Column) -> Column:
            total_sales = F.col("all_sales")
            return integer_divide(
                round_to_cents(amount) * (2 * points) + total_sales, total_sales * 2
            )

        return count_points_up_to(end) - count_points_up_to(end - length)

    blocks = sort_with_measures(
        lines.groupBy("block").agg(sum_money("line_amount").alias("block_amount")),
        ["block"],
        block_end=RunningSum("block_amount"),
    )
    selected_blocks = blocks.withColumn(
        "all_sales", blocks.agg(sum_money("block_amount")).scalar()
    ).where(count_points_in_range(F.col("block_end"), F.col("block_amount")) > 0)
    block_window = with_cumulative_frame(Window.partitionBy("block").orderBy("line_id"))
    block_start = F.col("block_end") - F.col("block_amount")
    # Safe to broadcast: there is at most one selected block per selection point.
    return (
        lines.join(F.broadcast(selected_blocks), "block")
        .withColumn(
            "cumulative_amount",
            round_to_cents(block_start + F.sum("line_amount").over(block_window)),
        )
        .withColumn(
            "hits",
            count_points_in_range(F.col("cumulative_amount"), F.col("line_amount")),
        )
        .where(F.col("hits") > 0)
        .select(
            "line_id",
            "transaction_id",
            "line_amount",
            "cumulative_amount",
            F.col("hits").cast("int"),
        )
    )


def sampled_exposure_estimate(
    ledger: Ledger, sample_size: int = 100_000, seed: int = 0
) -> DataFrame:
    """Estimate under-collected tax and tax on unsupported exemptions from an invoice sample.

    Each finding is weighted by the inverse of its invoice's inclusion probability, which makes
    the estimate unbiased. With `sample_size` invoices or fewer, all are included and the result
    is exact.
    """
    population_size = ledger.invoices.count()
    if population_size <= sample_size:
        sample = mark_covered(
            ledger.invoices.withColumn("chance", F.lit(1.0)), ledger.cover_spans
        )
        sampled_count = population_size
    else:
        # Materialize the sample and its customers so Spark knows they are small enough to
        # broadcast, which avoids shuffling the lines.
        priority_sample = _draw_priority_sample(ledger, sample_size, seed)
        sample = stash(
            mark_covered(priority_sample, ledger.cover_spans), "audit-sample"
        )
        customers = stash(
            ledger.customers.join(sample, "customer_id", "left_semi"), "audited"
        )
        ledger, sampled_count = ledger.replace(customers=customers), sample.count()
    findings = (
        ledger.detail_of(sample)
        .groupBy("transaction_id", "chance")
        .agg(
            F.sum(tax.undercharge()).alias("undercharged"),
            F.sum(F.when(tax.is_unsupported_exemption(), tax.statutory_tax())).alias(
                "unsupported"
            ),
        )
    )

    def build_estimate(exposure_type: str, amount_col: str) -> Column:
        weighted_amount = F.col(amount_col) / F.col("chance")
        exclusion_prob = 1 - F.col("chance")
        # The observed amount stays an exact decimal; only the extrapolated part is approximate.
        projected_amount = F.col(amount_col) + (weighted_amount * exclusion_prob).cast(
            "decimal(28,8)"
        )
        variance = F.sum(
            (weighted_amount * weighted_amount * exclusion_prob).cast("decimal(38,4)")
        )
        return F.struct(
            F.lit(exposure_type).alias("exposure_type"),
            F.lit(population_size).cast("bigint").alias("population_invoices"),
            F.lit(sampled_count).cast("bigint").alias("sampled_invoices"),
            sum_and_round(projected_amount).alias("estimate"),
            F.sqrt(coalesce_zero(variance)).alias("standard_error"),
        )

    estimates = F.array(
        build_estimate(UNDER_COLLECTED_TAX, "undercharged"),
        build_estimate(UNSUPPORTED_EXEMPTIONS, "unsupported"),
    )
    return findings.agg(estimates.alias("projections")).select(F.inline("projections"))


def _draw_priority_sample(ledger: Ledger, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` invoices weighted by amount, with inclusion probability `chance`.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). An invoice's priority is its amount
    divided by a uniform random number. It is selected if that exceeds a threshold, set to the
    priority ranked `sample_size + 1`.
    """
    weight = F.greatest(F.abs("invoice_amount"), F.lit(1))
    uniform = (F.shiftrightunsigned(_compute_sampling_hash(seed), 11) + 1) / float(
        1 << 53
    )
    invoices = ledger.invoice_totals.select(
        *ledger.invoices.columns,
        weight.alias("stake"),
        (weight / uniform).alias("priority"),
    )
    candidates = stash(
        _prefilter_top_n(invoices, "priority", sample_size + 1)
        .orderBy(F.desc("priority"), "transaction_id")
        .limit(sample_size + 1),
        "audit-shortlist",
    )
    threshold = candidates.agg(
        F.when(F.count("*") > sample_size, F.min("priority")).otherwise(0)
    ).scalar()
    return (
        candidates.withColumn("bar", threshold)
        .where(F.col("priority") > F.col("bar"))
        .select(
            *ledger.invoices.columns,
            (F.col("stake") / F.greatest("stake", "bar")).alias("chance"),
        )
    )


def _prefilter_top_n(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return a small superset of the top `n` rows by `value_col` to reduce the cost of sorting.

    The cutoff comes from a log-scale histogram of a few thousand bins. Values must be positive.
    """
    log_bin = F.floor(F.log2(value_col) * BANDS_PER_DOUBLING)
    for bin_id, row_count in sorted(
        df.groupBy(log_bin).count().collect(), reverse=True
    ):
        n -= row_count
        if n <= 0:
            return df.where(log_bin >= bin_id)
    return df


def _compute_sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "transaction_id")
