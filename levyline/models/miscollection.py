"""Predicting which invoices will be taxed wrongly, so that they can be checked before billing.

A logistic regression gives each line its chance of being wrong, and an invoice is at risk if
any of its lines is. All features are categorical, so the training lines collapse into counted
cells, and fitting takes no longer for a larger ledger.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.money import CENT
from levyline.operators.ledger import Ledger
from levyline.operators.rate_table import with_rate_count
from levyline.operators.relational import broadcast_if_small
from levyline.sources.scratch import stash

DEFAULT_CUTOFF = date(2026, 1, 1)

FOLDS = 5
# A product's record starts from this many imagined lines with the error rate below.
PRIOR_LINES = 4
PRIOR_ERROR_RATE = 0.05
PRODUCT_RISK_BANDS = 10
# A rate's age is told apart in steps of this many days, up to this many steps.
RATE_AGE_STEP_DAYS = 15
RATE_AGE_STEPS = 6

CELL_KEY = [
    "treatment",
    "jurisdiction_id",
    "tax_category",
    "interstate",
    "rate_age",
    "rates_conflict",
    "product_risk",
]
# Every feature is crossed with the treatment: what goes wrong depends on whether tax is due.
FEATURES = {
    "base": [],
    "place": ["jurisdiction_id"],
    "rate_scope": ["jurisdiction_id", "tax_category"],
    "sourcing": ["interstate"],
    "rate_change": ["rate_age"],
    "overlap": ["rates_conflict"],
    "product": ["product_risk"],
}


def miscollection_risk_model(
    ledger: Ledger, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Learn from invoices before `cutoff`, and score those from that day on between 0 and 1.

    `miscollected` tells whether a line of the invoice really was off by more than a cent.
    The tax charged on a scored invoice plays no part in any score.
    """
    lines = stash(_line_features(ledger, cutoff), "risk-lines")
    product_risk = stash(_product_risk(lines), "product-risk")
    lines = lines.join(broadcast_if_small(product_risk), ["product_id", "fold"])
    cells = stash(
        lines.groupBy(
            *CELL_KEY, "is_past", (F.col("is_past") & F.col("wrong")).alias("label")
        ).count(),
        "risk-cells",
    )
    all_right = F.exp(F.sum(F.log1p(-F.least("chance_wrong", F.lit(1 - 1e-9)))))
    return (
        lines.where(~F.col("is_past"))
        .join(_predict_cell_probabilities(cells), CELL_KEY)
        .groupBy("transaction_id")
        .agg(
            F.bool_or("wrong").cast("int").alias("miscollected"),
            F.round(1 - all_right, 6).alias("risk_score"),
        )
    )


def _line_features(ledger: Ledger, cutoff: date) -> DataFrame:
    is_past = F.col("txn_date") < F.lit(cutoff)
    rate_age = F.floor(F.datediff("txn_date", "effective_from") / RATE_AGE_STEP_DAYS)
    return with_rate_count(ledger.detail, ledger.tax_rates).select(
        "transaction_id",
        "product_id",
        "jurisdiction_id",
        "tax_category",
        F.when(tax.is_exempt_sale(), "exempt")
        .when(F.col("combined_rate").isNull(), "unrated")
        .when(F.col("is_taxable") == 0, "untaxed")
        .otherwise("taxed")
        .alias("treatment"),
        (F.col("home_state") != F.col("state_code")).alias("interstate"),
        F.least(rate_age, F.lit(RATE_AGE_STEPS)).alias("rate_age"),
        (F.col("num_rates") > 1).alias("rates_conflict"),
        is_past.alias("is_past"),
        F.when(is_past, F.pmod(F.hash("transaction_id"), FOLDS))
        .otherwise(FOLDS)
        .alias("fold"),
        F.coalesce(F.abs(tax.billing_error()) > F.lit(CENT), F.lit(False)).alias(
            "wrong"
        ),
    )


def _product_risk(lines: DataFrame) -> DataFrame:
    """Each product's past error rate as a band, per fold and taken from the other folds only.

    A line's own outcome thus never leaks into its features. Lines to be scored form a fold
    without evidence of its own, and so see the whole past.
    """
    evidence = F.col("is_past") & (F.col("treatment") == "taxed")
    product = Window.partitionBy("product_id")
    seen = F.sum("seen").over(product) - F.col("seen")
    wrong = F.sum("wrong").over(product) - F.col("wrong")
    error_rate = (wrong + PRIOR_LINES * PRIOR_ERROR_RATE) / (seen + PRIOR_LINES)
    band = F.floor(error_rate * PRODUCT_RISK_BANDS)
    return (
        lines.groupBy("product_id", "fold")
        .agg(
            F.count_if(evidence).alias("seen"),
            F.count_if(evidence & F.col("wrong")).alias("wrong"),
        )
        .select("product_id", "fold", band.alias("product_risk"))
    )


def _predict_cell_probabilities(cells: DataFrame) -> DataFrame:
    """`chance_wrong` for each cell that has lines to be scored."""
    cells = cells.withColumns(
        {
            name: F.concat_ws("|", "treatment", *parts)
            for name, parts in FEATURES.items()
        }
    )
    training = cells.where("is_past").withColumn("label", F.col("label").cast("double"))
    to_score = cells.where(~F.col("is_past"))
    if training.where(F.col("label") == 1).isEmpty():
        return to_score.select(*CELL_KEY, F.lit(0.0).alias("chance_wrong"))
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 13
            ),
            LogisticRegression(
                weightCol="count",
                regParam=1e-5,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            ),
        ]
    )
    # Each iteration is a job, and the cells are too few to be worth more than a handful of tasks.
    scored = pipeline.fit(training.repartition(4, *CELL_KEY)).transform(to_score)
    return scored.select(
        *CELL_KEY, vector_to_array(F.col("probability"))[1].alias("chance_wrong")
    )
