"""Invoice anomaly scoring against per-customer baselines.

The score is the sum of five signals, each expressed as a surprisal (negative log-likelihood).
Baselines are leave-one-out, and are shrunk towards the global baseline, which dominates for
customers with little history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.money import sum_money
from levyline.operators.ledger import RATE_KEYS, Ledger
from levyline.operators.ordering import RowNumber, sort_with_measures
from levyline.operators.relational import join_summary
from levyline.sources.scratch import stash

# Weight of the global prior in each customer's baseline, as a pseudo-count of invoices.
PRIOR_INVOICES = 5.0

# Minimum standard deviation for each numeric signal, so that tiny deviations from a
# zero-variance history do not produce large scores.
MIN_SPREADS = {"amount": 0.1, "price": 0.02, "tax": 0.01}


def invoice_anomaly_scores(ledger: Ledger) -> DataFrame:
    """Rank invoices that have detail rows, most anomalous first, and report each one's top signal.

    The signals are invoice amount, price versus list price, tax charged versus tax
    due, exemption status, and ship-to state.
    """
    invoices = stash(_invoice_signals(ledger), "invoice-signals")
    global_stats = invoices.agg(
        F.count("*").alias("invoices"),
        F.avg("exempt").alias("exempt_share"),
        *[F.array(F.avg(name), F.var_pop(name)).alias(name) for name in MIN_SPREADS],
    ).first()
    is_exempt = F.col("exempt") == 1
    exempt_share = F.lit(global_stats.exempt_share)
    surprisals = {name: _numeric_surprisal(name, global_stats) for name in MIN_SPREADS}
    surprisals["exemption"] = _categorical_surprisal(
        F.when(is_exempt, F.col("exempt_sum")).otherwise(
            F.col("invoices") - F.col("exempt_sum")
        ),
        F.when(is_exempt, exempt_share).otherwise(1 - exempt_share),
    )
    surprisals["destination"] = _categorical_surprisal(
        F.col("invoices_to_state"), F.col("state_invoices") / global_stats.invoices
    )

    state_counts = invoices.groupBy("state_code").agg(
        F.count("*").alias("state_invoices")
    )
    baselines = join_summary(
        _customer_baselines(invoices), state_counts, ["state_code"]
    )
    scores = {name: F.col(f"{name}_score") for name in surprisals}
    top_signal = F.greatest(
        *[
            F.struct(score.alias("score"), F.lit(name.upper()).alias("signal"))
            for name, score in scores.items()
        ]
    )
    scored = (
        invoices.join(baselines, ["customer_id", "state_code"])
        .select(
            "transaction_id",
            "invoice_no",
            "customer_id",
            "state_code",
            "invoice_amount",
            *[
                F.round(value, 4).alias(f"{name}_score")
                for name, value in surprisals.items()
            ],
        )
        .withColumn("anomaly_score", F.round(sum(scores.values()), 4))
        .withColumn("main_reason", top_signal["signal"])
    )
    return sort_with_measures(
        scored, [F.desc("anomaly_score"), "transaction_id"], anomaly_rank=RowNumber()
    )


def _invoice_signals(ledger: Ledger) -> DataFrame:
    invoice_columns = ["transaction_id", "invoice_no", "customer_id", "state_code"]
    # Overlapping rates would duplicate lines in the join, so end each rate before the next starts.
    next_start = F.lead("effective_from").over(
        Window.partitionBy(*RATE_KEYS).orderBy("effective_from", "rate_id")
    )
    rates = ledger.tax_rates.withColumn(
        "effective_to", F.least("effective_to", F.date_sub(next_start, 1))
    )
    amount = F.col("invoice_amount").cast("double")

    def log_scale(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0.0)))

    return (
        ledger.replace(tax_rates=rates)
        .detail.groupBy(
            *invoice_columns, tax.is_exempt_sale().cast("int").alias("exempt")
        )
        .agg(
            sum_money("line_amount").alias("invoice_amount"),
            sum_money(F.col("quantity") * F.col("list_price")).alias("list_amount"),
            sum_money(tax.billing_error()).alias("tax_error"),
        )
        .select(
            *invoice_columns,
            "invoice_amount",
            "exempt",
            log_scale(amount).alias("amount"),
            (log_scale(amount) - log_scale(F.col("list_amount").cast("double"))).alias(
                "price"
            ),
            (F.col("tax_error") / F.greatest(amount, F.lit(1.0))).alias("tax"),
        )
    )


def _customer_baselines(invoices: DataFrame) -> DataFrame:
    """Return the invoice count per customer and state, along with customer-level totals."""
    sums = {"invoices": F.lit(1), "exempt_sum": F.col("exempt")}
    for name in MIN_SPREADS:
        sums |= {
            f"{name}_sum": F.col(name),
            f"{name}_squares": F.col(name) * F.col(name),
        }
    customer_window = Window.partitionBy("customer_id")
    return (
        invoices.groupBy("customer_id", "state_code")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            "customer_id",
            "state_code",
            F.col("invoices").alias("invoices_to_state"),
            *[F.sum(name).over(customer_window).alias(name) for name in sums],
        )
    )


def _numeric_surprisal(name: str, global_stats: Row) -> Column:
    """Return the surprisal under a heavy-tailed Student's t fit to the customer's other invoices."""
    prior_mean, prior_var = (F.lit(moment) for moment in global_stats[name])
    value = F.col(name)
    weight = F.col("invoices") - 1 + PRIOR_INVOICES
    mean = (F.col(f"{name}_sum") - value + PRIOR_INVOICES * prior_mean) / weight
    sum_squares = (
        F.col(f"{name}_squares")
        - value**2
        + PRIOR_INVOICES * (prior_var + prior_mean**2)
    )
    variance = F.greatest(sum_squares / weight - mean**2, F.lit(MIN_SPREADS[name] ** 2))
    return (
        (PRIOR_INVOICES + 1)
        / 2
        * F.log1p((value - mean) ** 2 / variance / PRIOR_INVOICES)
    )


def _categorical_surprisal(category_count: Column, global_share: Column) -> Column:
    """Return a category's surprisal from its smoothed frequency in the customer's other invoices."""
    weight = F.col("invoices") - 1 + PRIOR_INVOICES
    return F.log(weight / (category_count - 1 + PRIOR_INVOICES * global_share))
