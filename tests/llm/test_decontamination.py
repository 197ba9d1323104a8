"""Test greedy string tiling against a reference, and contamination detection on synthetic data."""

from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from levyline.llm import decontamination, queries
from levyline.llm.arrays import mix64
from levyline.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import values

SEQUENCES = st.lists(st.integers(1, 2), max_size=40)


def compute_reference_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []

    def get_match_key(pattern_start, text_start):
        return (
            -next(
                n
                for n in range(len(pattern))
                if pattern[pattern_start + n] != text[text_start + n]
            ),
            pattern_start,
            text_start,
        )

    while True:
        neg_length, pattern_start, text_start = min(
            get_match_key(*pair)
            for pair in product(range(len(pattern)), range(len(text)))
        )
        if -neg_length < min_match:
            return tiles
        pattern[pattern_start : pattern_start - neg_length] = [
            "marked here"
        ] * -neg_length
        text[text_start : text_start - neg_length] = ["marked there"] * -neg_length
        tiles.append((pattern_start, text_start, -neg_length))


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_greedy_string_tiling_matches_reference(pattern, text, min_match):
    hashed = [mix64(np.array(sequence, np.uint64)) for sequence in (pattern, text)]
    assert greedy_string_tiling(*hashed, min_match) == compute_reference_tiles(
        pattern, text, min_match
    )


def test_detects_reordered_and_reformatted_items_without_false_positives(spark):
    item_words = generate_text(1, 40).split()
    chunks = [" ".join(item_words[start : start + 5]) for start in range(0, 40, 5)]
    coverage_by_text = {
        f"{generate_text(2, 80_000)} {' '.join(item_words)}": 1.0,
        f" {generate_text(3, 9)} ".join(reversed(chunks)): 1.0,
        ", ".join(item_words).title(): 1.0,
        " ".join(item_words[:20]): 0.5,
        " ".join(item_words[:19]): None,
        " and ".join([chunks[0], chunks[1], chunks[2]] * 9): None,
        " and ".join(
            " ".join(item_words[start : start + 3]) for start in range(0, 40, 3)
        ): None,
        "echo " * 9: None,
        "echo " * 10: 0.5,
    }
    benchmark_df = make_benchmark_df(
        spark, [(7, " ".join(item_words)), (8, "echo " * 20)]
    )
    results = (
        find_contamination(
            make_documents_df(spark, enumerate(coverage_by_text)), benchmark_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.coverage for row in results] == list(coverage_by_text.values())
    assert [row.contaminated for row in results] == [
        coverage is not None for coverage in coverage_by_text.values()
    ]
    assert results[0].tiles == [(0, 80_000, 40)] and len(results[1].tiles) == 8


def test_common_template_yields_no_candidates_but_counts_towards_coverage(
    spark, monkeypatch
):
    captured_dfs = {}
    original_stash = decontamination.stash
    monkeypatch.setattr(
        decontamination,
        "stash",
        lambda df, name: captured_dfs.setdefault(name, original_stash(df, name)),
    )
    template = generate_text(1, 12)
    benchmark_df = make_benchmark_df(
        spark,
        [(seed, f"{template} {generate_text(seed, 20)}") for seed in range(10, 60)],
    )
    texts = [f"{generate_text(seed, 30)} {template}" for seed in range(100, 200)]
    texts[7] = f"{generate_text(33, 4)} {texts[7]}"
    contaminated_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).where("contaminated")
    assert values(contaminated_df, "doc_id", "item_id", "coverage") == [(7, 33, 0.5)]
    assert captured_dfs["suspects"].count() == 1


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = generate_text(901, 40)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (5, leaked_text),
            (4, leaked_text),
            (6, f"{leaked_text}!"),
            (1, None),
            (2, ""),
            (None, "x"),
        ],
    )
    input_df = make_documents_df(spark, make_edge_case_rows())
    results = find_contamination(input_df, benchmark_df).collect()
    n_contaminated = sum(
        leaked_text in (text or "") for _, text in make_edge_case_rows()
    )
    assert len(results) == len(make_edge_case_rows())
    assert [(row.n_items, row.item_id) for row in results if row.contaminated] == [
        (2, 4)
    ] * n_contaminated
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert (
        clean_df.columns == input_df.columns
        and clean_df.count() == len(make_edge_case_rows()) - n_contaminated
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1, 9))]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1, 9))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    items = values(queries.table(spark, data_dir, "benchmark"), "text")
    rows = values(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    expected_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, data_dir).where(
        "contaminated"
    )
    assert expected_ids and set(values(contaminated_df, "doc_id")) == expected_ids
