"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). Each rule has a few predefined
candidate cutoffs and can also be disabled. Each combination of cutoffs has the null hypothesis
"it rejects more than `max_false_rejection` of this stratum's good documents". This is tested with
an exact binomial test on labelled documents, Bonferroni-corrected across all combinations and
strata. The guarantee holds simultaneously for all combinations whose null hypothesis is rejected,
so the best one can be selected without further correction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import lgamma, log, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.llm.quality_signals import BASE_COUNTS, compute_quality_signals
from levyline.operators.relational import broadcast_if_small
from levyline.sources.scratch import stash

CUTOFFS_SCHEMA = """stratum string, cutoffs array<double>, n_good long, n_good_rejected long,
    n_bad long, n_bad_rejected long, false_rejection_bound double"""


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ratio of two quality signals exceeds the chosen cutoff."""

    name: str
    numerator: str
    denominator: str
    candidates: tuple[float, ...]

    @property
    def ladder(self) -> list[float]:
        """The cutoffs ordered from lenient to strict. The first one disables the rule."""
        return [float("inf"), *sorted(self.candidates, reverse=True)]

    def ratio(self) -> Column:
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))

    def first_failed_step(self) -> Column:
        """Return the index of the first cutoff that rejects the document, or `len(ladder)`."""
        return sum((self.ratio() <= cutoff).cast("int") for cutoff in self.ladder)


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (1.0, 0.5, 0.25, 0.1)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.6, 0.45, 0.3, 0.15)),
    QualityRule("long_words", "word_chars", "n_words", (20.0, 14.0, 12.0, 10.0)),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.45, 0.3)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.28, 0.25, 0.2, 0.15)),
)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the rules on `labels` (`doc_id`, `quality` 1 or 0) and classify every document.

    Returns one row per input row: `doc_id`, the base counts and `base_failed` from
    `compute_quality_signals`, `kept`, `stratum`, `failed_rules` and the stratum's
    `false_rejection_bound`. Documents that fail the base rules, including null and empty texts,
    are always rejected. A ratio equal to its cutoff passes. Null is treated as its own stratum,
    and a stratum with too few labels for a guarantee uses only the base rules.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    signals = stash(
        compute_quality_signals(documents, F.col(stratum)), "quality-signals"
    )
    cutoffs = stash(
        calibrate(signals, labels, rules, max_false_rejection, confidence), "cutoffs"
    )
    cutoffs = broadcast_if_small(cutoffs.withColumnRenamed("stratum", "calibrated"))
    failures = [
        F.when(rule.ratio() > F.get("cutoffs", index), rule.name)
        for index, rule in enumerate(rules)
    ]
    return (
        signals.join(cutoffs, F.col("stratum").eqNullSafe(F.col("calibrated")), "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .select(
            "doc_id",
            *BASE_COUNTS,
            "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
            "stratum",
            "failed_rules",
            F.coalesce("false_rejection_bound", F.lit(0.0)).alias(
                "false_rejection_bound"
            ),
        )
    )


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a cutoff for each rule, returning one `CUTOFFS_SCHEMA` row per labelled stratum.

    If the labelled documents are a random sample, then with probability `confidence` no
    stratum's cutoffs reject more than `max_false_rejection` of its good documents that pass the
    base rules. The candidates are not fitted to the labels, so all labels serve as holdout data.
    Null labels are ignored, and a document with conflicting labels counts as good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1.")
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    first_failed_steps = F.array(*[rule.first_failed_step() for rule in rules]).alias(
        "steps"
    )
    # Pre-aggregate so that a stratum of any size has at most two rows per combination of steps.
    histogram = stash(
        signals.where(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", first_failed_steps, "good")
        .count(),
        "quality-cells",
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    cutoff_grid = [rule.ladder for rule in rules]

    def calibrate_stratum(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [_choose_cutoffs(pdf, cutoff_grid, max_false_rejection, alpha)]
        )

    return histogram.groupBy("stratum").applyInPandas(calibrate_stratum, CUTOFFS_SCHEMA)


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return P(X <= failures) for X ~ Binomial(trials, rate) by summing the exact PMF."""
    if failures >= trials:
        return 1.0
    # Terms over 40 standard deviations below the peak are negligible in double precision.
    peak_k = min(failures, int(trials * rate))
    min_k = max(peak_k - int(40 * sqrt(trials * rate * (1 - rate))) - 40, 0)
    log_first_term = lgamma(trials + 1) - lgamma(min_k + 1) - lgamma(trials - min_k + 1)
    log_first_term += min_k * log(rate) + (trials - min_k) * log1p(-rate)
    k = np.arange(min_k, failures)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    return float(np.exp(log_first_term + np.append(0.0, np.cumsum(log_ratios))).sum())


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate at significance level `alpha`."""
    low, high = failures / max(trials, 1), 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high


def _choose_cutoffs(
    histogram: pd.DataFrame,
    cutoff_grid: list[list[float]],
    max_risk: float,
    alpha: float,
) -> dict:
    shape = tuple(len(cutoffs) for cutoffs in cutoff_grid)
    good = histogram[histogram["good"]]
    bad = histogram[~histogram["good"]]
    n_good = int(good["count"].sum())
    good_rejected = _count_rejections(good, shape)
    bad_rejected = _count_rejections(bad, shape)

    grid_indices = np.indices(shape).reshape(len(shape), -1)
    test_alphas = alpha * _bonferroni_weights(grid_indices)
    is_valid = ~grid_indices.any(axis=0)
    for test_alpha in np.unique(test_alphas):
        is_valid |= (test_alphas == test_alpha) & (
            good_rejected <= _max_allowed_failures(n_good, max_risk, test_alpha)
        )

    # Rank valid combinations by fewest errors, then fewest false rejections, then most lenient.
    best = np.lexsort(
        (
            grid_indices.sum(axis=0),
            good_rejected,
            good_rejected - bad_rejected,
            ~is_valid,
        )
    )[0]
    has_enabled_rule = grid_indices[:, best].any()
    return {
        "stratum": histogram["stratum"].iloc[0],
        "cutoffs": [
            cutoffs[index] for cutoffs, index in zip(cutoff_grid, grid_indices[:, best])
        ],
        "n_good": n_good,
        "n_good_rejected": good_rejected[best],
        "n_bad": bad["count"].sum(),
        "n_bad_rejected": bad_rejected[best],
        "false_rejection_bound": (
            clopper_pearson_upper_bound(good_rejected[best], n_good, test_alphas[best])
            if has_enabled_rule
            else 0.0
        ),
    }


def _count_rejections(histogram: pd.DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Count the documents rejected by at least one rule for each combination of cutoffs."""
    passed = np.zeros(shape, np.int64)
    for steps, count in zip(histogram["steps"], histogram["count"]):
        passed[tuple(slice(step) for step in steps)] += count
    return histogram["count"].sum() - passed.ravel()


def _bonferroni_weights(grid_indices: np.ndarray) -> np.ndarray:
    """Return the Bonferroni weight of each combination of cutoffs.

    Half of the weight is reserved for the few combinations that use the same cutoff index for
    every rule, so that small strata can still reach significance on those.
    """
    is_diagonal = (grid_indices == grid_indices[0]).all(axis=0)
    return 0.5 * is_diagonal / is_diagonal.sum() + 0.5 / len(is_diagonal)


def _max_allowed_failures(trials: int, max_risk: float, alpha: float) -> int:
    """Return the largest failure count that rejects a rate of `max_risk`, or -1 if none does."""
    low, high = -1, trials
    while high - low > 1:
        mid = (low + high) // 2
        if mid <= trials * max_risk and binomial_cdf(mid, trials, max_risk) <= alpha:
            low = mid
        else:
            high = mid
    return low
