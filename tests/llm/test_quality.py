"""Test quality signals against a Python reference, and the error bounds of calibrated cutoffs."""

from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from levyline.llm import quality, queries
from levyline.llm.quality import (
    binomial_cdf,
    classify_quality,
    clopper_pearson_upper_bound,
)
from levyline.llm.quality_signals import BASE_COUNTS, compute_quality_signals
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, lang string"


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_signal_counts_match_python_reference(spark, sample_dir):
    passage = generate_text(1, 15)
    texts = [
        "a <b> #\n \n \na <b> #\r\na <b> #\n\n",
        *(
            f"{passage} {generate_text(2, filler_length)} {passage}"
            for filler_length in (69, 70)
        ),
        *(generate_text(3, length) for length in (19, 20)),
        *(
            row.text
            for row in queries.table(
                spark, sample_dir("sf0.001"), "documents"
            ).collect()
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    signals_df = compute_quality_signals(make_documents_df(spark, rows), F.lit(None))
    expected = Counter(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert (
        to_multiset(signals_df.select("doc_id", *BASE_COUNTS, "base_failed"))
        == expected
    )


@pytest.mark.parametrize(
    "failures, trials", [(0, 1), (0, 200), (7, 200), (150, 200), (95, 2000), (5, 5)]
)
def test_binomial_cdf_matches_exact_value(failures, trials):
    rate = Fraction(1, 20)
    exact = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert binomial_cdf(failures, trials, 0.05) == pytest.approx(float(exact), rel=1e-9)


def test_clopper_pearson_upper_bound_matches_known_values():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * (0.0099 / 10**9) ** 0.5, abs=1e-8
    )


def test_unsafe_cutoff_selection_rate_is_within_significance_level():
    # The strictest cutoff catches most bad documents, but its true false rejection rate is 5.5%.
    rng = np.random.default_rng(0)
    candidate_cutoffs = [float("inf"), 3.0, 2.0, 1.0]
    selections = Counter()
    for _ in range(200):
        good_counts = rng.multinomial(1500, [0.005, 0.015, 0.035, 0.945])
        histogram = pd.DataFrame(
            {
                "stratum": "en",
                "steps": [[1], [2], [3], [4]] * 2,
                "good": [True] * 4 + [False] * 4,
                "count": [*good_counts, 500, 500, 5000, 0],
            }
        )
        selections[
            quality._choose_cutoffs(histogram, [candidate_cutoffs], 0.05, 0.05)[
                "cutoffs"
            ][0]
        ] += 1
    assert selections[1.0] <= 0.05 * 200 and selections[2.0] >= 180


def test_cutoffs_are_calibrated_per_stratum(spark):
    rows, labels, doc_groups = [], [], []

    def add_documents(lang, has_symbols, count, label):
        for _ in range(count):
            text = generate_text(len(rows), 30)
            labels.append((len(rows), label))
            doc_groups.append((lang, has_symbols))
            rows.append(
                (len(rows), text.replace(" ", "## ") if has_symbols else text, lang)
            )

    for lang, count in (("en", 400), (None, 400), ("few", 20)):
        add_documents(lang, False, count, 1)
        add_documents(lang, True, 30, 0)
    add_documents("code", True, 400, 1)
    add_documents("code", True, 900, 0)
    add_documents("unlabelled", True, 5, None)
    result = classify_quality(
        make_documents_df(spark, rows, SCHEMA), make_labels_df(spark, labels * 2)
    ).collect()
    assert {doc_groups[row.doc_id] for row in result if not row.kept} == {
        ("en", True),
        (None, True),
    }
    assert sum(not row.kept for row in result) == 60 and len(result) == len(rows)
    assert all(0 < row.false_rejection_bound <= 0.05 for row in result if not row.kept)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_only_base_rules_apply_without_labels(spark, rows):
    documents_df = make_documents_df(spark, [(*row, None) for row in rows], SCHEMA)
    result_df = classify_quality(documents_df, make_labels_df(spark, [(None, 1)]))
    assert to_multiset(result_df.select("doc_id", "kept")) == Counter(
        (doc_id, not compute_reference_counts(text)[-1]) for doc_id, text in rows
    )
