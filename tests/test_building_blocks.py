"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from levyline.operators import components
from levyline.operators.ordering import (
    Lead,
    Lag,
    RowNumber,
    RunningSum,
    rank_descending,
    sort_with_measures,
)
from levyline.operators.periods import merge_periods, count_overlapping_periods
from tests.support import to_multiset, force_many_partitions, values

BASE_DATE = date(2025, 1, 1)
CALENDAR = [BASE_DATE + timedelta(offset) for offset in range(45)]


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame with half its rows on one key, plus nulls and many ties."""
    with force_many_partitions(spark):
        yield spark.range(2000).select(
            F.hash("id").alias("time"),
            F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 900).alias("key"),
            F.nullif(F.col("id") % 3, F.lit(0)).alias("value"),
        )


def get_max_partition_rows(df) -> int:
    return max(
        Counter(values(df.select(F.spark_partition_id().alias("id")), "id")).values()
    )


def test_sort_with_measures_matches_window_functions_and_preserves_order(lopsided):
    group_keys = ("key",)
    actual = sort_with_measures(
        lopsided,
        ["key", "time"],
        overall=RowNumber(),
        number=RowNumber(within=group_keys),
        running=RunningSum("value", within=group_keys),
        before=Lag("value", within=group_keys),
        after=Lead("value", within=group_keys),
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = lopsided.select(
        "*",
        F.row_number().over(Window.orderBy("key", "time")),
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert actual.collect() == expected.orderBy("key", "time").collect()
    assert get_max_partition_rows(actual) < 500


def test_ties_share_rank_across_partitions(lopsided):
    actual = rank_descending(lopsided, "key", "time", "rank")
    expected = lopsided.withColumn("rank", F.rank().over(Window.orderBy(F.desc("key"))))
    assert to_multiset(actual) == to_multiset(expected)
    assert get_max_partition_rows(actual) < 500


@pytest.fixture(scope="module")
def periods():
    rng = Random(3)
    return [
        (key, CALENDAR[start], rng.choice([None, *CALENDAR[start - 2 : start + 8]]))
        for key in range(200)
        for start in rng.choices(range(2, 30), k=rng.randrange(7))
    ]


def count_daily_coverage(periods) -> Counter:
    return Counter(
        (key, day)
        for key, start, end in periods
        for day in CALENDAR
        if start <= day <= (end or day)
    )


def test_merge_periods_returns_maximal_contiguous_intervals(spark, periods):
    df = spark.createDataFrame(periods, "key int, start date, end date")
    merged = merge_periods(df, ["key"], "start", "end").collect()
    coverage = count_daily_coverage(periods)
    assert count_daily_coverage(row[:3] for row in merged) == dict.fromkeys(coverage, 1)
    assert not any(
        (row.key, row.first_day - timedelta(1)) in coverage for row in merged
    )
    num_valid_periods = sum(start <= (end or start) for _, start, end in periods)
    assert sum(row.num_periods for row in merged) == num_valid_periods


def test_count_overlapping_periods_matches_daily_coverage(spark, periods):
    df = spark.createDataFrame(periods, "key int, start date, end date")
    intervals = count_overlapping_periods(df, ["key"], "start", "end").collect()
    assert set(
        count_daily_coverage(interval[:3] for interval in intervals).values()
    ) == {1}
    expanded = [
        interval[:3] for interval in intervals for _ in range(interval.num_periods)
    ]
    assert count_daily_coverage(expanded) == count_daily_coverage(periods)


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = Random(5)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(2000, node) for node in range(2001, 3000)]
    random_edges = [
        (rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(500)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), *chain_edges[:5]]
    expected = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = expected[source] | expected[target]
        expected.update(dict.fromkeys(merged, merged))

    calls, contract = [], components._contract
    monkeypatch.setattr(
        components, "_contract", lambda *args: calls.append(1) or contract(*args)
    )
    labels = components.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    groups = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert labels.count() == len(expected)
    assert {frozenset(nodes) for _, nodes in groups} == set(
        map(frozenset, expected.values())
    )
    assert len(calls) <= 10
