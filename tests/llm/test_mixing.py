"""Test source mixing against a sequential reference scheduler, and its per-source lag bound."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from levyline.llm.mixing import capped_weights, mix_sources, schedule_mix
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import to_multiset, values

SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)], SCHEMA
    )


def make_weights_df(spark, weights):
    return spark.createDataFrame(
        [(source, float(weight)) for source, weight in weights],
        "source string, weight double",
    )


def schedule_earliest_deadline_first(weights, n_slots):
    block_counts = dict.fromkeys(weights, 0)
    for slot in range(n_slots):
        eligible_sources = [
            source
            for source in weights
            if floor(block_counts[source] / weights[source]) <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda source: (
                ceil((block_counts[source] + 1) / weights[source]),
                source,
            ),
        )
        yield slot, source, block_counts[source]
        block_counts[source] += 1


@pytest.mark.parametrize("block_size", [1, 3])
def test_schedule_matches_earliest_deadline_first_with_lag_under_one_block(
    spark, block_size
):
    shares = {"a": 11, "b": 5, "c": 1, "d": 1, "e": 1, "f": 1, "g": 3}
    weights = {source: Fraction(share, 23) for source, share in shares.items()}
    input_df = make_corpus_df(
        spark, {source: 12 * share for source, share in shares.items()} | {"g": 500}
    )
    schedule_df = schedule_mix(
        input_df, make_weights_df(spark, shares.items()), block_size
    )
    selected_rows = schedule_df.where("selected").orderBy("position").collect()
    assert [row.position for row in selected_rows] == list(range(12 * 23))
    blocks = selected_rows[::block_size]
    assert [(row.slot, row.source, row.block) for row in blocks] == list(
        schedule_earliest_deadline_first(weights, len(blocks))
    )
    block_counts = Counter()
    for row in blocks:
        block_counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(block_counts[source] - (row.slot + 1) * weight) < 1
            for source, weight in weights.items()
        )
    assert "Python" not in schedule_df._jdf.queryExecution().executedPlan().toString()


def test_mix_is_independent_of_partitioning_and_preserves_columns(spark):
    input_df = make_corpus_df(spark, {"a": 40, "b": 40})
    weights_df = make_weights_df(spark, [("a", 0.75), ("b", 0.25)])
    expected_order = values(
        schedule_mix(input_df, weights_df).where("selected").orderBy("position"),
        "doc_id",
    )
    mixed_df = mix_sources(input_df.repartition(5), weights_df)
    assert (
        mixed_df.columns == input_df.columns
        and values(mixed_df, "doc_id") == expected_order
    )
    assert Counter(doc_id < 40 for doc_id in expected_order) == {True: 40, False: 13}


def test_caps_dominant_source_and_keeps_small_sources(spark):
    input_df = make_corpus_df(
        spark, {"hot": 600, "usual": 100} | {f"tiny{i}": 1 for i in range(300)}
    )
    schedule_rows = schedule_mix(
        input_df, capped_weights(input_df), period=10
    ).collect()
    selected_counts = Counter(
        row.source.rstrip("0123456789") for row in schedule_rows if row.selected
    )
    assert selected_counts == {"hot": 100, "usual": 100, "tiny": 300}
    assert len({row.position for row in schedule_rows}) == 1000


def assert_exact_mix(selected_rows, expected_counts):
    total = sum(expected_counts.values())
    weights = {
        source: Fraction(count, total) for source, count in expected_counts.items()
    }
    assert Counter(row.source for row in selected_rows) == expected_counts
    assert [(row.slot, row.source, row.block) for row in selected_rows] == list(
        schedule_earliest_deadline_first(weights, total)
    )
    for row in selected_rows:
        weight = weights[row.source]
        assert row.weight == pytest.approx(float(weight))
        assert row.release == floor(row.block / weight)
        assert row.deadline == ceil((row.block + 1) / weight)
        assert (
            row.slot * weight - row.block < 1
            and row.block + 1 - (row.slot + 1) * weight < 1
        )


def test_large_weights_get_full_quota_with_lag_under_one_block(spark):
    sizes = {f"s{i}": 11 + 97 * i for i in range(15)}
    input_df = make_corpus_df(spark, sizes | {"hot": 9650})
    schedule_df = schedule_mix(input_df, capped_weights(input_df))
    assert_exact_mix(
        schedule_df.where("selected").orderBy("slot").collect(), sizes | {"hot": 2000}
    )


@pytest.mark.parametrize("period", [16, 2048])
def test_each_low_weight_source_gets_its_own_scheduling_windows(spark, period):
    sizes = {"a": 5000, "b": 3301} | {f"light{i}": 1 + i % 4 for i in range(30)}
    schedule_df = schedule_mix(
        make_corpus_df(spark, sizes),
        make_weights_df(spark, sizes.items()),
        period=period,
    )
    assert_exact_mix(schedule_df.where("selected").orderBy("slot").collect(), sizes)


def test_handles_null_sources_duplicate_rows_and_missing_weights(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (1, "x", "unweighted"),
        (2, "x", "zero"),
    ]
    weights_df = make_weights_df(
        spark, [(None, 1), (None, 2), ("zero", 0), ("absent", 5), ("unweighted", "nan")]
    )
    schedule_df = schedule_mix(make_documents_df(spark, rows, SCHEMA), weights_df)
    assert to_multiset(schedule_df.select("source", "position", "selected")) == Counter(
        [("unweighted", None, False), ("zero", None, False)]
        + [(None, position, True) for position in range(len(make_edge_case_rows()))]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_corpus_df(spark, {})
    assert mix_sources(empty_df, capped_weights(empty_df)).collect() == []
