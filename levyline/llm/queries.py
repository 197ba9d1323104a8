"""Corpus operators with their production settings, each a function of (spark, data_dir).

`data_dir` contains these Parquet tables: `documents` (doc_id, text, lang, source), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm import (
    decontamination,
    mixing,
    near_duplicates,
    pseudo_likelihood,
    quality,
    substring_dedup,
    suffix_array_dedup,
    token_files,
    toxicity,
    url_filter,
)
from levyline.llm.subword_classifier import SubwordClassifier
from levyline.llm.url_filter import ALLOW, BLOCK, UrlRule
from levyline.sources.scratch import generate_scratch_path
from levyline.sources.tables import get_table_path

END_OF_DOCUMENT = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality counts and verdicts with at most a 5% false rejection rate per language."""
    return quality.classify_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    return toxicity.train_toxicity(documents, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and return counts and checksums."""
    return substring_dedup.remove_repeated_words(
        table(spark, data_dir, "documents")
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the full corpus."""
    documents = table(spark, data_dir, "documents")
    model = pseudo_likelihood.train_masked_model(documents)
    return pseudo_likelihood.score_pseudo_likelihood(documents, model)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and checksums."""
    return suffix_array_dedup.remove_repeated_bytes(
        table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that caps the weight of dominant sources."""
    documents = table(spark, data_dir, "documents")
    return mixing.schedule_mix(documents, mixing.capped_weights(documents))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files in id order and return their `token_checksums`."""
    token_dir = output_dir or generate_scratch_path(spark, "tokens")
    token_files.write_token_files(
        table(spark, data_dir, "documents"),
        token_dir,
        token_files.default_tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return token_checksums(spark, token_dir)


def token_checksums(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the start offset, token count and token id CRC32 of each document in `token_dir`."""
    return token_files.read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES` and the default vocabulary."""
    return url_filter.classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return near_duplicates.jaccard_classes(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, in any order."""
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
