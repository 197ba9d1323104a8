"""Candidate search in a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a few values of its signature. Sorted by label, the documents
are the leaves of a prefix trie, and a node is a run of leaves with a common prefix. Two documents
of similarity s share a tree's node at depth d with probability s^d.

A document's candidates are all leaves under its nodes at a fixed depth: the greatest at which a
pair exactly at the threshold collides in some tree with the target recall. Oversized nodes get no
special treatment. A longer prefix only separates a document from a large cluster of near
duplicates by including its unique edits, which none of its matches share, so a data-dependent
depth would break the recall guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.arrays import binary_parts, run_start_mask

VALUE_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """Parameters for a forest of `trees` tries, searched between `max_depth` and `min_depth`.

    `crowd` is the number of shingle sets at which a group is considered large.
    """

    recall: float = 0.9999
    trees: int = 24
    max_depth: int = 8
    min_depth: int = 4
    crowd: int = 64

    @property
    def signature_length(self) -> int:
        return self.trees * self.max_depth

    def sure_depth(self, threshold: float) -> int:
        """Return the longest prefix length that meets the target recall when used in every tree."""
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            if (1 - threshold**depth) ** self.trees <= 1 - self.recall:
                return depth
        raise ValueError(
            f"A recall of {self.recall} at {threshold} needs more trees or a smaller min_depth."
        )


def find_matching_leaves(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return the matching `leaves` and a `home` for each `id` that shares a prefix in some trie.

    Each leaf has its `tree`, its `label` and the length of the longest prefix `matched` by another
    leaf. `home` is the smallest `doc_id` seen in those leaves' nodes at `min_depth`.
    """
    label_bytes = forest.max_depth * VALUE_BYTES
    labels = F.array(
        *[
            F.substring("signature", tree * label_bytes + 1, label_bytes)
            for tree in range(forest.trees)
        ]
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_annotate_leaves(leaves, forest) for leaves in batches)

    return (
        signatures.select("id", "doc_id", F.posexplode(labels).alias("tree", "label"))
        .orderBy("label", "tree", "id")
        .mapInArrow(
            annotate_batches, "id long, tree int, label binary, matched int, home long"
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("tree", "label", "matched")).alias("leaves"),
            F.min("home").alias("home"),
        )
    )


def find_candidate_nodes(
    documents: DataFrame, forest: LshForest, threshold: float
) -> DataFrame:
    """Explode `leaves` into one row per shared trie `node` at `forest.sure_depth(threshold)`."""
    depth = forest.sure_depth(threshold)
    prefix = F.substring("label", 1, depth * VALUE_BYTES)
    other_columns = [name for name in documents.columns if name != "leaves"]
    return (
        documents.select(*other_columns, F.inline("leaves"))
        .where(F.col("matched") >= depth)
        .select(*other_columns, F.xxhash64("tree", prefix).alias("node"))
    )


def _annotate_leaves(leaves: pa.RecordBatch, forest: LshForest) -> pa.RecordBatch:
    """Compute `matched` and `home` for a batch of sorted leaves, and drop unmatched leaves.

    Sorting spreads even one huge node over many tasks. The first and last nodes may extend past
    the batch boundary, so their leaves are always kept.
    """
    values = binary_parts(leaves["label"], np.uint16)[0].reshape(-1, forest.max_depth)
    doc_ids = leaves["doc_id"].to_numpy()
    matched_depth = np.zeros(len(leaves), np.int32)
    is_start = run_start_mask(*values[:, : forest.min_depth].T)
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    for depth in range(forest.min_depth, forest.max_depth + 1):
        is_start |= run_start_mask(values[:, depth - 1])
        node_ids = np.cumsum(is_start) - 1
        node_sizes = np.bincount(node_ids)[node_ids]
        matched_depth[
            (node_sizes > 1) | (node_ids == 0) | (node_ids == node_ids[-1])
        ] = depth
    columns = {name: leaves[name] for name in ("id", "tree", "label")}
    columns |= {"matched": matched_depth, "home": min_doc_ids}
    return pa.record_batch(columns).filter(matched_depth > 0)
