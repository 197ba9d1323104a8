"""Customer segmentation by buying behaviour, to target certificate reviews beyond declared types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.money import sum_money
from levyline.operators.ledger import Ledger
from levyline.sources.scratch import checkpoint

# K-means can converge to a poor local optimum, so restart with a new seed until the unexplained
# variance ratio is at most this threshold, or MAX_ATTEMPTS is reached.
GOOD_FIT_THRESHOLD = 0.43
MAX_ATTEMPTS = 4


def customer_compliance_segments(
    ledger: Ledger, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each invoiced customer's volume, exempt and interstate shares, and k-means segment."""
    profiles = checkpoint(customer_profiles(ledger))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = _with_standardized_features(profiles)
    models = []
    for attempt in range(MAX_ATTEMPTS):
        k_means = KMeans(
            k=segments, seed=seed + attempt, predictionCol="segment", tol=0.01
        )
        models.append(k_means.fit(features_df))
        if _unexplained_variance_ratio(models[-1]) <= GOOD_FIT_THRESHOLD:
            break
    return (
        min(models, key=_unexplained_variance_ratio)
        .transform(features_df)
        .drop("features")
    )


def customer_profiles(ledger: Ledger) -> DataFrame:
    """Return each customer's invoice count, sales, and shares of exempt and interstate invoices."""
    per_state = ledger.state_invoices.groupBy("customer_id", "state_code").agg(
        F.count("*").alias("invoices"),
        F.count_if(tax.is_exempt_sale()).alias("exempt"),
        sum_money("invoice_amount").alias("sales"),
    )
    interstate = F.when(
        F.col("state_code") != F.col("home_state"), F.col("invoices")
    ).otherwise(0)
    return (
        ledger.with_customer(per_state)
        .groupBy("customer_id")
        .agg(
            F.sum("invoices").alias("num_invoices"),
            sum_money("sales").alias("sales"),
            (F.sum("exempt") / F.sum("invoices")).alias("exempt_share"),
            (F.sum(interstate) / F.sum("invoices")).alias("interstate_share"),
        )
    )


def _unexplained_variance_ratio(model: KMeansModel) -> float:
    """Return the within-cluster share of total variance, assuming unit-variance features."""
    total_sum_squares = sum(model.summary.clusterSizes) * len(model.clusterCenters()[0])
    return model.summary.trainingCost / total_sum_squares


def _with_standardized_features(profiles: DataFrame) -> DataFrame:
    """Add standardized `features`, log-scaling volumes so a few huge customers do not dominate."""
    features = [
        F.log("num_invoices"),
        F.log1p(F.greatest("sales", F.lit(0))),
        F.col("exempt_share"),
        F.col("interstate_share"),
    ]
    moments = profiles.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    standardized = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return profiles.withColumn("features", array_to_vector(F.array(standardized)))
