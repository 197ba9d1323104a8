"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the matches.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. `lsh_forest` finds the candidate sets to compare.
3. `SimilarityVerifier` compares them exactly, emitting link counts and a spanning forest
   instead of every pair.
4. The connected components of that forest are the clusters (classes).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.llm.arrays import binary_array
from levyline.llm.corpus import (
    DOCUMENT_KEY,
    select_id_and_text,
    map_texts,
    ensure_min_parallelism,
    settle,
    text_hash,
)
from levyline.llm.lsh_forest import LshForest
from levyline.llm.shingles import ShingleSets
from levyline.llm.verification import CELL_DOCUMENTS, SimilarityVerifier
from levyline.operators.components import connected_components
from levyline.operators.relational import broadcast_if_small, join_summary

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def jaccard_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    cell_documents: int = CELL_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id` and `n_links` for each input row.

    Two rows are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold`. There are no false positives, and a pair exactly at the threshold is
    found with probability `forest.recall`. A class is a connected component, identified by its
    smallest id. A text shorter than `shingle_words` is a single shingle, so it only links to its
    duplicates. Null texts, texts without words and rows with a null id have no links; a null id
    also gets a null class. Duplicate rows are linked to each other.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(
        documents, SimilarityVerifier(threshold, shingle_words, forest, cell_documents)
    )
    return clusters.drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row with the smallest id per `jaccard_classes` cluster, with all input columns.

    If that id has several distinct texts, one row per text is kept. All null-id rows are kept.
    """
    clusters = _cluster_documents(
        documents, SimilarityVerifier(threshold, shingle_words, forest)
    )
    duplicate_keys = settle(
        clusters.where(F.col("n_links") > 0)
        .groupBy(*DOCUMENT_KEY, (F.col("doc_id") == F.col("class_id")).alias("leads"))
        .count()
        .where(~F.col("leads") | (F.col("count") > 1)),
        "duplicates",
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), text_hash()
    )
    canonical_df = (
        keyed_df.join(
            broadcast_if_small(duplicate_keys.where("leads")), DOCUMENT_KEY, "left_semi"
        )
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy(*DOCUMENT_KEY).orderBy(F.to_json("row"))
            ),
        )
        .where("turn = 1")
    )
    unique_df = keyed_df.join(
        broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti"
    )
    return (
        unique_df.select("row").unionByName(canonical_df.select("row")).select("row.*")
    )


def _cluster_documents(documents: DataFrame, verifier: SimilarityVerifier) -> DataFrame:
    df = select_id_and_text(documents, text_hash())
    sketches = _compute_sketches(
        ensure_min_parallelism(df), verifier.shingle_words, verifier.forest
    )
    sketches = settle(sketches, "sketches")
    is_comparable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    shingle_sets = settle(
        sketches.where(is_comparable)
        .groupBy(*DIGEST_COLUMNS, "size", "signature")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            F.count("*").alias("copies"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    links = settle(verifier.links(df, shingle_sets), "links")

    components = connected_components(
        links.where("id <> root").select(
            F.col("id").alias("source"), F.col("root").alias("target")
        )
    )
    linked_sets = settle(
        links.groupBy("id", "doc_id")
        .agg(F.sum("links").alias("links"))
        .join(components.withColumnRenamed("node", "id"), "id"),
        "linked-sets",
    )
    class_ids = linked_sets.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    linked_sets = join_summary(linked_sets, class_ids, ["component"]).select(
        "id", "links", "class_id"
    )
    assignments = shingle_sets.join(linked_sets, "id", "left").select(
        *DIGEST_COLUMNS,
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    skipped_df = sketches.where(~is_comparable).select(
        *DOCUMENT_KEY,
        F.col("doc_id").alias("class_id"),
        F.lit(0).cast("long").alias("n_links"),
    )
    return (
        sketches.where(is_comparable)
        .join(assignments, DIGEST_COLUMNS)
        .select(*skipped_df.columns)
        .unionByName(skipped_df)
    )


def _compute_sketches(
    df: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    signature_length = forest.signature_length

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle_words)
        signature = binary_array(
            sets.signatures(signature_length).ravel(),
            np.arange(len(batch) + 1) * signature_length,
        )
        keys = {name: batch[name] for name in DOCUMENT_KEY}
        return keys | dict(
            zip(DIGEST_COLUMNS, sets.digests()), size=sets.sizes, signature=signature
        )

    schema = """doc_id long, text_hash long, digest_high long, digest_low long, size long,
        signature binary"""
    return map_texts(df, sketch_batch, schema)
