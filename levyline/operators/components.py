"""Connected components of a graph given as a DataFrame of edges.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions", 2018). Each iteration merges every node into the node of lowest random
priority within two hops. Stars collapse immediately, paths shrink by a constant factor and fully
contracted components are removed, so it converges in a few iterations on ever smaller graphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import ColumnOrName
from levyline.operators.relational import join_summary
from levyline.sources.scratch import checkpoint, stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`source`, `target`) with its connected component.

    Returns `node` and `component`, an arbitrary but deterministic member of the node's component.
    """
    edges = stash(edges.select("source", "target"), "edges")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = checkpoint(_find_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = stash(_contract(edges, leaders), "edges")

    labels = leader_mappings.pop()
    while leader_mappings:
        final_labels = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        labels = (
            leader_mappings.pop()
            .join(final_labels, "leader", "left")
            .select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return labels.withColumnRenamed("leader", "component")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`, the lowest-priority node within two hops."""

    def priority(node: ColumnOrName) -> Column:
        return F.xxhash64(F.lit(seed), node)

    def propagate_labels(
        df: DataFrame, source_label: str, target_label: str
    ) -> DataFrame:
        best_label = F.when(
            priority(source_label) <= priority(target_label), F.col(source_label)
        ).otherwise(F.col(target_label))
        endpoint = F.explode(F.array("source", "target"))
        return (
            df.select(endpoint.alias("node"), best_label.alias("offer"))
            .groupBy("node")
            .agg(F.min_by("offer", priority("offer")).alias("leader"))
        )

    one_hop_leaders = propagate_labels(edges, "source", "target")
    return propagate_labels(
        _with_leaders(edges, one_hop_leaders), "source_leader", "target_leader"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_columns = ["source_leader", "target_leader"]
    return (
        _with_leaders(edges, leaders)
        .select(
            F.least(*leader_columns).alias("source"),
            F.greatest(*leader_columns).alias("target"),
        )
        .where(F.col("source") != F.col("target"))
        .distinct()
    )


def _with_leaders(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = join_summary(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return edges
