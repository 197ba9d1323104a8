"""A five-stage pipeline that turns raw documents into token files for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. Its
result is written as Parquet and read back as the next stage's `docs`. All stages but the last
keep the schema of `documents`, so the mixing order is carried by the row order.
Extra columns of any name pass through, long texts are not truncated, and empty input gives
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyline.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    token_files,
    toxicity,
)
from levyline.llm.corpus import settle, file_order_keys
from levyline.sources.scratch import generate_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents, and drop every document it flags.

    Duplicate rows get the same prediction. Null and empty texts are kept unless the labels
    indicate otherwise.
    """
    model = queries.train_toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster of exact and near duplicates.

    Duplicate rows are kept once. Rows with a null id, a null text or no words are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that leak a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those that are overrepresented.

    Null is treated as its own source, and every row counts as one document regardless of its text.
    """
    return mixing.mix_sources(docs, mixing.capped_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files in stored order, then read back and index the files.

    Every row is written. A null or empty text is encoded as just the end-of-document token.
    """
    token_dir = output_dir or generate_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs,
        token_dir,
        token_files.default_tokenizer_path(),
        queries.END_OF_DOCUMENT,
        file_order_keys(docs),
    )
    return queries.token_checksums(spark, token_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`.

    Token files are written to `output_dir`, which must be empty, or by default to shared scratch
    space.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        docs = settle(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output_dir)
