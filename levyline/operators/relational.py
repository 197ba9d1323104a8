"""Join and aggregation helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import all_of

BROADCAST_LIMIT_BYTES = 32 << 20


def is_small(df: DataFrame) -> bool:
    """Return whether the unfiltered source files of `df` total at most `BROADCAST_LIMIT_BYTES`.

    This bounds the size of `df` as long as no transformation multiplies its rows. A source of
    unknown size is treated as large.
    """
    return get_source_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def get_source_size_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]
    return sum(int(str(size)) for size in sizes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it is small. A larger input is shuffled, with skewed partitions split."""
    return F.broadcast(df) if is_small(df) else df


def hint_shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with `df` as the build side if it is small, for fact-to-fact joins.

    Without the hint, Spark broadcasts whichever side has small files, which may be the one with
    more rows, and then runs the rest of the query in the one or two tasks that scan the other.
    """
    return df.hint("shuffle_hash") if is_small(df) else df


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a skewed `df` to a `summary` that is already aggregated by `join_keys`.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle, and a plain join would reuse the summary's partitioning instead. Also joining on a
    hash of the keys forces a separate shuffle of the summary without changing the result.
    """
    summary_keys = [f"_summary_{key}" for key in join_keys]
    predicates = [
        F.col(left) == F.col(right) for left, right in zip(join_keys, summary_keys)
    ]
    predicates.append(F.hash(*join_keys) == F.hash(*summary_keys))
    if condition is not None:
        predicates.append(condition)
    renamed_summary = summary.withColumnsRenamed(dict(zip(join_keys, summary_keys)))
    return df.join(renamed_summary, all_of(predicates), how).drop(*summary_keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_cols` values.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version_cols, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
        .select(*df.columns)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), parts)
