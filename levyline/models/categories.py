"""Tax category prediction from product names, to map new products and detect miscoded ones.

The model is naive Bayes over the words of the name. Word counts are kept in a DataFrame and
joined to the names, so the vocabulary can scale with the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import coalesce_zero
from levyline.operators.relational import join_summary

CATEGORIES = ("TPP", "SAAS", "SERVICE", "GROCERY", "DIGITAL", "APPAREL")

# Every fifth labelled product, by id, is held out to measure accuracy.
HOLD_OUT_EVERY = 5
# Smoothing pseudo-count per word, distributed according to the category priors.
PRIOR_STRENGTH = 1.0


def product_category_classifier(
    products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each product with its predicted category, confidence and review flag.

    The model is fitted on the TRAIN split only. Predictions are null if that split is empty.
    """
    tokenized = products.select(
        "product_id",
        "tax_category",
        F.when(~F.col("tax_category").isin(list(categories)), "UNLABELLED")
        .when(F.col("product_id") % HOLD_OUT_EVERY == 0, "TEST")
        .otherwise("TRAIN")
        .alias("data_split"),
        F.array_distinct(F.split(F.lower("product_name"), r"[^\p{L}\p{N}]+")).alias(
            "words"
        ),
    )
    is_train = F.col("data_split") == "TRAIN"
    counts = dict(tokenized.where(is_train).groupBy("tax_category").count().collect())
    priors = {
        name: counts[name] / sum(counts.values())
        for name in categories
        if name in counts
    }
    if priors:
        words = tokenized.withColumn(
            "word", F.explode_outer(F.array_remove("words", ""))
        ).drop("words")
        predictions = _predict(
            words, _word_log_likelihood_ratios(words.where(is_train), priors), priors
        )
    else:
        predictions = tokenized.drop("words").withColumns(
            {
                "predicted_category": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    matches_label = F.col("predicted_category").eqNullSafe(F.col("tax_category"))
    return predictions.withColumn("needs_review", ~matches_label)


def _word_log_likelihood_ratios(
    words: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Return each word's log-likelihood ratio for every category, in the order of `priors`.

    Brand names and filler words vary across categories about as much as expected by chance,
    so each word is weighted by how far its chi-square statistic exceeds that level.
    Ratios are cast to decimal so that sums are order-independent and equal names score equally.
    """
    total = F.count("*")
    class_stats = [
        (F.count_if(F.col("tax_category") == name), prior)
        for name, prior in priors.items()
    ]
    chi_square = sum(
        (count - total * prior) ** 2 / (total * prior) for count, prior in class_stats
    )
    weight = F.greatest(1 - F.try_divide(F.lit(len(priors) - 1), chi_square), F.lit(0))
    lifts = [
        (count / prior + PRIOR_STRENGTH) / (total + PRIOR_STRENGTH)
        for count, prior in class_stats
    ]
    log_ratios = F.array(
        [(weight * F.log(lift)).cast("decimal(8,6)") for lift in lifts]
    )
    return words.groupBy("word").agg(log_ratios.alias("evidence"))


def _predict(
    words: DataFrame, log_ratios: DataFrame, priors: dict[str, float]
) -> DataFrame:
    scores = [
        F.log(F.lit(prior))
        + coalesce_zero(F.sum(F.col("evidence")[index]).cast("double"))
        for index, prior in enumerate(priors.values())
    ]
    max_score = F.array_max("scores")
    prediction = F.element_at(
        F.lit(list(priors)), F.array_position("scores", max_score).cast("int")
    )
    odds = [F.exp(F.col("scores")[index] - max_score) for index in range(len(priors))]
    product_columns = ["product_id", "tax_category", "data_split"]
    return (
        join_summary(words, log_ratios, ["word"], "left")
        .groupBy(*product_columns)
        .agg(F.array(scores).alias("scores"))
        .select(
            *product_columns,
            prediction.alias("predicted_category"),
            (1 / sum(odds)).alias("confidence"),
        )
    )
