"""Test the subword toxicity classifier on held-out documents. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levyline.llm import queries, toxicity
from levyline.llm.subword_classifier import fit_classifier
from levyline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

INSULTS = ["grumblewort", "snarfwick", "blatherdax"]


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(seed * 7 + part, 25)} {rng.choice(insults)}!"
        for part in range(3)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model():
    texts = [generate_toxic_text(seed, INSULTS) for seed in range(60)]
    texts += [generate_text(10_000 + seed, 78) for seed in range(300)]
    return fit_classifier([(pa.array(texts), np.repeat([1, 0], [60, 300]))], [300, 60])


def test_detects_misspellings_unseen_in_training(model):
    misspelled = ["GRUMBLEWORRT", "snarfwik", "blatherdaxx", "grumbleworts"]
    toxic_scores = model.probabilities(
        pa.array([generate_toxic_text(500 + seed, misspelled) for seed in range(50)])
    )
    clean_scores = model.probabilities(
        pa.array([generate_text(20_000 + seed, 78) for seed in range(200)])
    )
    assert toxic_scores.min() > clean_scores.max() and clean_scores.max() < 0.5
    assert (toxic_scores >= 0.5).mean() >= 0.9


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    assert scores_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.where("held_out").join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    documents_df, labels_df = (
        queries.table(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    base_model, flipped_model = (
        queries.train_toxicity_model(documents_df, df)
        for df in (labels_df, labels_df.withColumn("toxic", flipped_label))
    )
    assert len(base_model.buckets) and np.array_equal(
        base_model.embeddings, flipped_model.embeddings
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = generate_text(1, 60_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, f"{long_text} {' '.join(INSULTS * 2000)}"),
    ]
    documents_df = make_documents_df(spark, rows)
    scores = score_toxicity(documents_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.predicted] == [2]
    assert len({row.score for row in scores if row.doc_id in (9000, 9001, 9002)}) == 1
    non_toxic_df = drop_toxic(documents_df, model)
    assert (
        non_toxic_df.columns == documents_df.columns
        and non_toxic_df.count() == len(rows) - 1
    )


def test_documents_score_as_non_toxic_without_usable_labels(spark):
    for rows in ([], [(1, "some words"), (2, None)]):
        documents_df = make_documents_df(spark, rows)
        untrained_model = train_toxicity(
            documents_df, make_labels_df(spark, [(1, None), (2, 1), (None, 1)])
        )
        assert [
            row.score for row in score_toxicity(documents_df, untrained_model).collect()
        ] == pytest.approx([1 / 3] * len(rows))


def test_training_sample_respects_size_limits_and_deduplicates(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit_classifier",
        lambda batches, class_sizes, _: (batches, class_sizes),
    )
    rows = [(n, f"{n:0100d}") for n in range(50)] + [
        (50 + n, f"short {n % 20}") for n in range(50)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 50)) for doc_id, _ in rows]
    )
    ((_, sampled_labels),), class_sizes = train_toxicity(
        make_documents_df(spark, rows), labels_df, sample_documents=20, sample_bytes=900
    )
    assert np.bincount(sampled_labels).tolist() == [4, 10] and class_sizes == [50, 20]
