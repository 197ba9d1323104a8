"""Test the Jaccard similarity join against a brute-force reference, and LSH forest recall."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from levyline.llm import queries, verification
from levyline.llm.lsh_forest import (
    LshForest,
    find_matching_leaves,
    find_candidate_nodes,
)
from levyline.llm.near_duplicates import drop_near_duplicates, jaccard_classes
from levyline.llm.shingles import ShingleSets
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def extract_shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def compute_reference_clusters(rows):
    shingle_sets = [
        extract_shingles(text) if doc_id is not None else set() for doc_id, text in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    return Counter(
        (doc_id, min(rows[member][0] for member in cluster), n_links)
        for (doc_id, _), cluster, n_links in zip(rows, clusters, link_counts)
    )


def make_near_duplicate_rows():
    """Build a large cluster, a transitive chain, near-threshold pairs and boilerplate rows."""
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(120)
    ] + [base_text] * 30
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 8)]
    for seed in range(20):
        words = generate_text(100 + seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    texts += [f"{boilerplate} {generate_text(300 + seed, 25)}" for seed in range(100)]
    texts += ["two words", "two  words\n", "two other"]
    return [*enumerate(reversed(texts)), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "sizes", [{}, {"cell_documents": 16, "forest": LshForest(crowd=8)}]
)
def test_clusters_and_link_counts_match_brute_force(spark, sizes):
    assert to_multiset(
        jaccard_classes(make_documents_df(spark, make_near_duplicate_rows()), **sizes)
    ) == compute_reference_clusters(make_near_duplicate_rows())


def test_counts_links_in_dense_cluster_without_pairwise_cell_comparison(
    spark, monkeypatch
):
    captured_dfs = {}
    original_settle = verification.settle
    monkeypatch.setattr(
        verification,
        "settle",
        lambda df, name: captured_dfs.setdefault(name, original_settle(df, name)),
    )
    base_text = generate_text(1, 250)
    rows = list(
        enumerate(
            [
                *(replace_random_words(base_text, seed, 2) for seed in range(600)),
                replace_random_words(base_text, 0, 5),
            ]
        )
    )
    clusters_df = jaccard_classes(
        make_documents_df(spark, rows), cell_documents=50, forest=LshForest(crowd=20)
    )
    assert to_multiset(clusters_df) == compute_reference_clusters(rows)
    assert captured_dfs["seats"].count() < 2 * len(rows)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = (
        queries.table(spark, sample_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.near_duplicate_classes(spark, sample_dir("sf0.01"))
    ) == compute_reference_clusters(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(1, 100)
    rows = [
        (5, base_text),
        (5, base_text),
        (7, replace_random_words(base_text, 1, 1)),
        (8, generate_text(2, 50)),
    ]
    rows += [(None, base_text), (9, None), (10, ""), (11, "")]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == Counter(
        [(5,), (8,), (None,), (9,), (10,), (11,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_prefix_collision_rate_matches_recall_bound_assumption():
    word_lists = [generate_text(seed, 104).split() for seed in range(1500)]
    full_signatures, truncated_text_signatures = (
        ShingleSets.of(
            pa.array([" ".join(words[:length]) for words in word_lists]), 5
        ).signatures(192)
        for length in (104, 84)
    )
    hash_matches = (full_signatures == truncated_text_signatures).reshape(
        len(word_lists), 24, 8
    )
    for depth in (1, 5, 8):
        n_matching_trees = hash_matches[:, :, :depth].all(axis=2).sum(axis=1)
        assert n_matching_trees.mean() == pytest.approx(24 * 0.8**depth, rel=0.03)
        assert n_matching_trees.var() == pytest.approx(
            24 * 0.8**depth * (1 - 0.8**depth), rel=0.15
        )


def test_large_cluster_is_searched_at_guaranteed_recall_depth_in_every_tree(spark):
    base_text = generate_text(1, 184)
    forest = LshForest()
    texts = pa.array([replace_random_words(base_text, seed, 2) for seed in range(1500)])
    signatures = ShingleSets.of(texts, 5).signatures(forest.signature_length)
    signatures_df = spark.createDataFrame(
        [
            (doc_id, doc_id, signature.tobytes())
            for doc_id, signature in enumerate(signatures)
        ],
        "id long, doc_id long, signature binary",
    )
    candidate_nodes_pdf = find_candidate_nodes(
        find_matching_leaves(signatures_df, forest), forest, 0.8
    ).toPandas()
    is_candidate_pair = np.eye(len(texts), dtype=bool)
    for _, ids in candidate_nodes_pdf.groupby("node")["id"]:
        is_candidate_pair[np.ix_(ids, ids)] = True

    depth = forest.sure_depth(0.8)
    expected = np.zeros_like(is_candidate_pair)
    for labels in signatures.reshape(len(texts), forest.trees, -1).swapaxes(0, 1):
        node_ids = np.unique(labels[:, :depth], axis=0, return_inverse=True)[1].ravel()
        expected |= node_ids[:, None] == node_ids
    assert (is_candidate_pair == expected).all()
    assert (1 - 0.8**depth) ** forest.trees <= 1 - forest.recall


def test_large_cluster_near_threshold_meets_recall_target(spark):
    base_text = generate_text(1, 184)
    texts = [replace_random_words(base_text, seed, 2) for seed in range(1500)]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    indices = np.arange(len(texts))
    overlaps = shingle_sets.overlaps(indices, indices)
    n_true_links = (
        5 * overlaps
        >= 4 * (shingle_sets.sizes[:, None] + shingle_sets.sizes - overlaps)
    ).sum() - len(texts)
    clusters_df = jaccard_classes(make_documents_df(spark, enumerate(texts)))
    n_found_links = sum(row.n_links for row in clusters_df.collect())
    assert LshForest().recall * n_true_links <= n_found_links <= n_true_links


def test_rejects_unachievable_recall_target(spark):
    with pytest.raises(ValueError, match="more trees"):
        jaccard_classes(make_documents_df(spark, []), threshold=0.3)
