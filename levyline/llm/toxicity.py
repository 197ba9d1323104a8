"""Score documents for toxicity with a subword classifier trained on labelled documents.

Training uses a bounded sample. Scoring processes each full text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm.corpus import (
    select_id_and_text,
    ensure_min_parallelism,
    split_batches,
    settle,
    text_hash,
)
from levyline.llm.subword_classifier import SubwordClassifier, Training, fit_classifier

THRESHOLD = 0.5

# Larger than the default batch size, because each word's subwords are computed once per batch.
SCORING_BATCH_BYTES = 2 << 20


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 20_000,
    sample_bytes: int = 32 << 20,
    config: Training = Training(),
) -> SubwordClassifier:
    """Train the classifier on the documents listed in `labels` (`doc_id`, `toxic` 1 or 0).

    The sample is pseudorandom and deterministic. It is capped at `sample_documents` full texts and
    `sample_bytes` of text, with both limits split evenly between the classes. Null labels and null
    texts are ignored. Identical texts are deduplicated and labelled toxic if any copy is. If only
    one class is present, every text gets the same score, on that class's side of the threshold.
    With no labels, every text scores 1/3.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_id_and_text(documents, text_hash()).where(F.col("text").isNotNull())
    labelled = settle(
        texts.select("doc_id", "text_hash", F.octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.max("toxic").cast("int").alias("toxic")),
        "labelled-texts",
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    def sample_class(label: int) -> DataFrame:
        return (
            labelled.where(
                (F.col("toxic") == label) & (F.col("size") <= sample_bytes // 2)
            )
            .orderBy("text_hash")
            .limit(sample_documents // 2)
            .withColumn("total", F.sum("size").over(Window.orderBy("text_hash")))
            .where(F.col("total") <= sample_bytes // 2)
        )

    sample = (
        texts.join(
            F.broadcast(sample_class(0).unionByName(sample_class(1))), "text_hash"
        )
        .select("text_hash", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    batches = [
        (batch["text"], batch["toxic"].to_numpy())
        for batch in split_batches(
            sample.combine_chunks().to_batches(), limit=SCORING_BATCH_BYTES
        )
    ]
    return fit_classifier(
        batches, [class_counts.get(label, 0) for label in (0, 1)], config
    )


def score_toxicity(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Score each input row, returning `doc_id`, `score` (0 to 1) and `predicted` (1 if >= 0.5).

    The score depends only on the text. Null texts and texts without words all get the same score.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    score = _score(documents.sparkSession, model)
    return (
        ensure_min_parallelism(select_id_and_text(documents))
        .select("doc_id", score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def drop_toxic(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    return ensure_min_parallelism(documents).where(
        _score(documents.sparkSession, model) < THRESHOLD
    )


def _score(spark: SparkSession, model: SubwordClassifier) -> Column:
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = SubwordClassifier(**broadcast_params.value)
        for texts in batches:
            chunks = split_batches(
                [pa.record_batch({"text": texts})], limit=SCORING_BATCH_BYTES
            )
            yield pa.array(
                np.concatenate(
                    [[], *(classifier.probabilities(chunk["text"]) for chunk in chunks)]
                )
            )

    return predict_toxicity(F.make_valid_utf8(F.col("text").cast("string")))
