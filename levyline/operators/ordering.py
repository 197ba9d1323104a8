"""Distributed running sums, row numbers, lag and lead for windows too large for one task.

Spark processes each window group in a single task, and an unpartitioned window sends all rows
to one task. `sort_with_measures` instead sorts the rows into balanced range partitions, so a
large group can span many of them. The window is evaluated per partition and then adjusted
with an offset computed from the group's rows in the other partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from levyline.functions.columns import ColumnOrName, coalesce_zero
from levyline.sources.scratch import checkpoint

PARTITION_ID_COLUMN = "_slice"
POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over the sort order, reset for each group of the `within` columns."""

    within: tuple[str, ...] = field(default=(), kw_only=True)

    @abstractmethod
    def summary(self) -> Column:
        """Return the partial aggregate of a group's rows in one partition."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a partition's offset from the summaries of the group's other partitions.

        For lag and lead, the offset is the boundary value of the adjacent partition.
        """

    @abstractmethod
    def value(self, offset: Column, row_window: WindowSpec) -> Column:
        """Return the result for a row. `offset` is null if no other partition contributes."""


@dataclass(frozen=True)
class RowNumber(WindowMeasure):
    """The 1-based row number."""

    def summary(self) -> Column:
        return F.count("*")

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def value(self, offset: Column, row_window: WindowSpec) -> Column:
        return coalesce_zero(offset) + F.row_number().over(row_window)


@dataclass(frozen=True)
class RunningSum(WindowMeasure):
    """The cumulative sum of `source`, including the current row."""

    source: str

    def summary(self) -> Column:
        return F.sum(self.source)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def value(self, offset: Column, row_window: WindowSpec) -> Column:
        return coalesce_zero(offset) + coalesce_zero(
            F.sum(self.source).over(with_cumulative_frame(row_window))
        )


@dataclass(frozen=True)
class Lag(WindowMeasure):
    """The previous row's `source` value, or null for the first row."""

    source: str

    def summary(self) -> Column:
        return F.max_by(self.source, POSITION_COLUMN)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def value(self, offset: Column, row_window: WindowSpec) -> Column:
        is_first_row = F.lag(POSITION_COLUMN).over(row_window).isNull()
        return F.when(is_first_row, offset).otherwise(
            F.lag(self.source).over(row_window)
        )


@dataclass(frozen=True)
class Lead(WindowMeasure):
    """The next row's `source` value, or null for the last row."""

    source: str

    def summary(self) -> Column:
        return F.min_by(self.source, POSITION_COLUMN)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def value(self, offset: Column, row_window: WindowSpec) -> Column:
        is_last_row = F.lead(POSITION_COLUMN).over(row_window).isNull()
        return F.when(is_last_row, offset).otherwise(
            F.lead(self.source).over(row_window)
        )


def with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sort_exceptions(
    df: DataFrame, order_by: Sequence[ColumnOrName], unique_key: str
) -> DataFrame:
    """Sort the small result of a large join, breaking ties by `unique_key`.

    Spark runs the stage before a sort twice, the first time to sample range boundaries.
    Repartitioning first makes that stage a cheap shuffle read and avoids recomputing the join.
    """
    return df.repartition(unique_key).orderBy(*order_by, unique_key)


def sort_with_measures(
    df: DataFrame, order_by: Sequence[ColumnOrName], **measures: WindowMeasure
) -> DataFrame:
    """Return `df` sorted by `order_by`, with one column added per measure.

    `order_by` should be unique, since tied rows cannot be split across partitions. It must
    begin with each measure's `within` columns, which must not be null. The sort is checkpointed
    eagerly, because partition boundaries are sampled and could change if it were recomputed.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                PARTITION_ID_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    result = sorted_df.repartitionById(
        max(sorted_df.rdd.getNumPartitions(), 1), PARTITION_ID_COLUMN
    )
    for group_keys in sorted({measure.within for measure in measures.values()}):
        group_measures = {
            name: measure
            for name, measure in measures.items()
            if measure.within == group_keys
        }
        window = Window.partitionBy(PARTITION_ID_COLUMN, *group_keys).orderBy(
            POSITION_COLUMN
        )
        # At most two rows per partition: only its first and last groups can cross a boundary.
        offsets = F.broadcast(
            _compute_partition_offsets(sorted_df, group_keys, group_measures)
        )
        result = result.join(
            offsets, [PARTITION_ID_COLUMN, *group_keys], "left"
        ).withColumns(
            {
                name: measure.value(F.col("_carried")[name], window)
                for name, measure in group_measures.items()
            }
        )
        result = result.drop("_carried")
    return result.sortWithinPartitions(PARTITION_ID_COLUMN, POSITION_COLUMN).select(
        *df.columns, *measures
    )


def rank_descending(
    df: DataFrame, value_col: str, unique_key: str, rank_col: str
) -> DataFrame:
    """Sort by `value_col` descending and add `rank_col`, with gaps after ties as in SQL `RANK`.

    `unique_key` is only used to spread a large group of ties across partitions.
    """
    numbered = sort_with_measures(
        df,
        [F.desc(value_col), unique_key],
        overall=RowNumber(),
        among_ties=RowNumber(within=(value_col,)),
    )
    return numbered.select(
        *df.columns, (F.col("overall") - F.col("among_ties") + 1).alias(rank_col)
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, group_keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    summaries = (
        _filter_boundary_groups(sorted_df, group_keys)
        .groupBy(PARTITION_ID_COLUMN, *group_keys)
        .agg(*[measure.summary().alias(name) for name, measure in measures.items()])
    )
    group_window = Window.partitionBy(*group_keys)
    offsets = [
        measure.carry(F.col(name), group_window.orderBy(PARTITION_ID_COLUMN)).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return (
        summaries.withColumns(
            {"_carried": F.struct(*offsets), "_slices": F.count("*").over(group_window)}
        )
        .where(F.col("_slices") > 1)
        .select(PARTITION_ID_COLUMN, *group_keys, "_carried")
    )


def _filter_boundary_groups(
    sorted_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Keep only each partition's first and last groups, to avoid shuffling the others."""
    if not group_keys:
        return sorted_df
    group_hash = F.xxhash64(*group_keys)
    boundaries = sorted_df.groupBy(PARTITION_ID_COLUMN).agg(
        F.min_by(group_hash, POSITION_COLUMN).alias("_first"),
        F.max_by(group_hash, POSITION_COLUMN).alias("_last"),
    )
    return sorted_df.join(F.broadcast(boundaries), PARTITION_ID_COLUMN).where(
        group_hash.isin(F.col("_first"), F.col("_last"))
    )
