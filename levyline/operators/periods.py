"""Convert overlapping date periods into disjoint ones.

A date falls in at most one disjoint period, so joining sales to them cannot duplicate rows.
Both operators first aggregate their input to one row per key and day. This bounds each window
by the number of distinct days, however many periods a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.operators.ordering import with_cumulative_frame

# Sentinel epoch day for open-ended periods, later than any real date.
OPEN_END_DAY = 2_000_000_000


def merge_periods(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping, nested or adjacent periods into contiguous date ranges.

    Returns `keys`, `first_day`, `last_day` (null if open-ended) and `num_periods`. Periods that
    end before they start are ignored.
    """
    periods_by_start = (
        _to_epoch_days(df, keys, start_col, end_col)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("num_periods"))
    )
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_by_start.withColumn(
            "follows_gap", F.col("start") > max_previous_end + 1
        )
        .withColumn(
            "run", F.count_if("follows_gap").over(with_cumulative_frame(window))
        )
        .groupBy(*keys, "run")
        .agg(
            _from_epoch_day(F.min("start")).alias("first_day"),
            _from_epoch_day(F.max("end")).alias("last_day"),
            F.sum("num_periods").alias("num_periods"),
        )
        .drop("run")
    )


def count_overlapping_periods(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Split each key's periods into disjoint date ranges and count the periods covering each.

    Returns `keys`, `first_day`, `last_day` (null if open-ended) and a positive `num_periods`.
    """
    boundary_events = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct((F.col("end") + 1).alias("day"), F.lit(-1).alias("step")),
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        _to_epoch_days(df, keys, start_col, end_col)
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            *keys,
            _from_epoch_day(F.col("day")).alias("first_day"),
            _from_epoch_day(F.lead("day").over(window) - 1).alias("last_day"),
            F.sum("step").over(with_cumulative_frame(window)).alias("num_periods"),
        )
        .where(F.col("num_periods") > 0)
    )


def _to_epoch_days(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    return df.select(
        *keys,
        F.unix_date(start_col).alias("start"),
        F.coalesce(F.unix_date(end_col), F.lit(OPEN_END_DAY)).alias("end"),
    ).where(F.col("start") <= F.col("end"))


def _from_epoch_day(epoch_day: Column) -> Column:
    return F.when(epoch_day < OPEN_END_DAY, F.date_from_unix_date(epoch_day))
