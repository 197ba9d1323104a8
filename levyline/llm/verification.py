"""Exact Jaccard verification of LSH forest candidates, in tasks of bounded size.

Shingle sets that are close in the forest form a group, and each group is split into cells of
bounded size. A tile is a pair of cells, and contains the sets from each cell that share a probed
node with the other cell's group. One task computes all intersection sizes in a tile with a matrix
product, so pairs are never materialized as rows or counted twice.

A large cluster of near-duplicates would still produce a quadratic number of tiles. However, Jaccard
distance obeys the triangle inequality: sets within half the maximum distance of the same centre
are all linked to each other. Links within such a clique are counted without pairwise comparison,
and its members are compared only with sets outside it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from levyline.llm.corpus import (
    DOCUMENT_KEY,
    get_partition_count,
    settle,
    get_task_count,
)
from levyline.llm.lsh_forest import (
    LshForest,
    find_matching_leaves,
    find_candidate_nodes,
)
from levyline.llm.shingles import ShingleSets
from levyline.operators.relational import broadcast_if_small, join_summary

# Target cell size. A cell holds fewer documents if they would exceed the shingle target.
CELL_DOCUMENTS = 512
CELL_SHINGLES = 500_000

MEMBER_COLUMNS = ["id", "copies", "size", *DOCUMENT_KEY]
LINK_SCHEMA = "id long, doc_id long, links long, root long"


@dataclass(frozen=True)
class SimilarityVerifier:
    threshold: float
    shingle_words: int
    forest: LshForest
    cell_documents: int = CELL_DOCUMENTS

    def __post_init__(self) -> None:
        self.forest.sure_depth(self.threshold)

    def links(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return rows of `id`, `doc_id`, a partial `links` count and a local component `root`.

        `sets` must have `MEMBER_COLUMNS` and a `signature`. Each link is weighted by the
        other set's `copies`.
        """
        members = find_matching_leaves(sets, self.forest).join(
            sets.select(*MEMBER_COLUMNS), "id"
        )
        members = settle(members.withColumnRenamed("home", "group"), "leaves")
        members = settle(self._with_cliques(members, texts), "groups")
        cliques = members.where("in_clique")
        clique_totals = cliques.groupBy("group").agg(
            F.sum("copies").alias("all"), F.min("id").alias("root")
        )
        clique_links = join_summary(cliques, clique_totals, ["group"]).select(
            "id", "doc_id", (F.col("all") - F.col("copies")).alias("links"), "root"
        )
        return (
            _group_texts_by(settle(self._seats(members), "seats"), texts, "low", "high")
            .applyInArrow(self._for_tasks(_find_links_in_tile), LINK_SCHEMA)
            .unionByName(clique_links.where("links > 0"))
        )

    def _for_tasks(
        self, func: Callable[[pa.Table, ShingleSets, float], pa.Table]
    ) -> Callable:
        threshold = self.threshold
        shingle_words = self.shingle_words

        def process_group(members: pa.Table) -> pa.Table:
            # Deduplicate by id, since duplicate input rows join the same text more than once.
            members = members.take(
                np.unique(members["id"].to_numpy(), return_index=True)[1]
            )
            return func(
                members, ShingleSets.of(members["text"], shingle_words), threshold
            )

        return process_group

    def _in_cells(self, members: DataFrame) -> DataFrame:
        """Assign each member to a `cell`, and add its group's `n_cells` and `crowded` flag."""
        cells_needed = F.greatest(
            F.count("*") / self.cell_documents, F.sum("size") / CELL_SHINGLES
        )
        groups = members.groupBy("group").agg(
            F.ceil(cells_needed).alias("n_cells"),
            (F.count("*") >= self.forest.crowd).alias("crowded"),
        )
        cell = F.xxhash64("group", F.pmod(F.xxhash64(*DOCUMENT_KEY), "n_cells"))
        return join_summary(members, groups, ["group"]).withColumn("cell", cell)

    def _with_cliques(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Flag clique members and regroup large groups by the centre of each cell.

        Cells from the same near-duplicate cluster share a centre.
        """
        large_groups = settle(
            self._in_cells(members).where("crowded").select("cell", *MEMBER_COLUMNS),
            "crowds",
        )
        if large_groups.isEmpty():
            return members.withColumn("in_clique", F.lit(False))
        clique_membership = _group_texts_by(large_groups, texts, "cell").applyInArrow(
            self._for_tasks(_find_cliques_in_cell),
            "id long, centre long, in_clique boolean",
        )
        centre_group = F.when(F.isnotnull("centre"), F.xxhash64("centre", "in_clique"))
        return (
            members.join(clique_membership, "id", "left")
            .withColumn("group", F.coalesce(centre_group, "group"))
            .fillna({"in_clique": False})
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Explode each member into one row per tile, keyed by the cell pair `low` and `high`."""
        members = settle(self._in_cells(members), "cells")
        other_cell = F.xxhash64("other.group", "part")
        return (
            members.select("cell", *MEMBER_COLUMNS)
            .join(self._meetings(members), "id")
            .withColumn("other", F.explode("others"))
            .withColumn(
                "part", F.explode(F.sequence(F.lit(0), F.col("other.n_cells") - 1))
            )
            .select(
                F.least("cell", other_cell).alias("low"),
                F.greatest("cell", other_cell).alias("high"),
                "cell",
                *MEMBER_COLUMNS,
            )
        )

    def _meetings(self, members: DataFrame) -> DataFrame:
        """For each `id`, collect into `others` the groups with a leaf under a node it probes."""
        groups = members.select("id", "group", "n_cells", "in_clique", "leaves")
        probes = find_candidate_nodes(groups, self.forest, self.threshold)
        nodes = settle(
            probes.groupBy("node", "group", "n_cells", "in_clique").count(),
            "forest-nodes",
        )
        node_groups = nodes.select("node", F.struct("group", "n_cells").alias("other"))
        has_unverified_pairs = (F.col("count") > 1) & ~F.col("in_clique")
        candidate_groups = (
            nodes.join(node_groups, "node")
            .where((F.col("other.group") != F.col("group")) | has_unverified_pairs)
            .groupBy("node", "group")
            .agg(F.collect_list("other").alias("present"))
        )
        return (
            join_summary(probes, candidate_groups, ["node", "group"])
            .groupBy("id")
            .agg(F.array_distinct(F.flatten(F.collect_set("present"))).alias("others"))
        )


def _group_texts_by(members: DataFrame, texts: DataFrame, *keys: str) -> GroupedData:
    n_partitions = get_partition_count(
        members, members.agg(F.sum("size")).first()[0], 2 * CELL_SHINGLES
    )
    joined = texts.join(broadcast_if_small(members), DOCUMENT_KEY)
    return joined.repartition(get_task_count(members, n_partitions), *keys).groupBy(
        *keys
    )


def _find_cliques_in_cell(
    cell: pa.Table, sets: ShingleSets, threshold: float
) -> pa.Table:
    centre, similarity = sets.closeness_to_centre()
    # The epsilon excludes sets exactly on the boundary, so they are still compared pairwise.
    in_clique = similarity >= (1 + threshold) / 2 + 1e-9
    return pa.table(
        {"id": cell["id"], "centre": np.full(len(cell), centre), "in_clique": in_clique}
    )


def _find_links_in_tile(
    tile: pa.Table, sets: ShingleSets, threshold: float
) -> pa.Table:
    cell = tile["cell"].to_numpy()
    left, right = (
        np.flatnonzero(cell == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersection = sets.overlaps(left, right)
    similarity = intersection / (
        sets.sizes[left, None] + sets.sizes[right] - intersection
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = similarity >= threshold
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    links = adjacency @ tile["copies"].to_numpy()
    roots = tile["id"].take(_find_component_roots(adjacency))
    columns = {
        "id": tile["id"],
        "doc_id": tile["doc_id"],
        "links": links,
        "root": roots,
    }
    return pa.table(columns).filter(links > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
