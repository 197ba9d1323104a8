"""Exact, parallel earliest-deadline-first (EDF) scheduling of unit-time jobs in Spark SQL.

Time is partitioned into intervals (the `stretch` column). A job whose window lies within one
interval runs there, ahead of all jobs due after that interval, and the slots these jobs occupy do
not depend on their order. Jobs whose windows cross a boundary can therefore be scheduled on the
remaining slots alone, and are assigned the same interval as in the full schedule. This subproblem
is solved recursively with longer intervals. Once every job has an interval, each interval is
scheduled independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from levyline.llm.corpus import get_partition_count, settle, get_task_count
from levyline.operators.ordering import (
    WindowMeasure,
    RowNumber,
    sort_with_measures,
    with_cumulative_frame,
)

MIN_GROWTH = 4


@dataclass(frozen=True)
class RunningMax(WindowMeasure):
    """Running maximum of `source`, up to and including the current row."""

    source: str

    def summary(self) -> Column:
        return F.max(self.source)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        return F.greatest(
            carried, F.max(self.source).over(with_cumulative_frame(row_window))
        )


def earliest_deadline_first(
    jobs: DataFrame, base_interval: int, max_overlap: int
) -> DataFrame:
    """Assign a `slot` to each `job`. Requires that all deadlines can be met.

    A job is a struct with `deadline` as its first field and a `release` field. Ties are broken by
    struct ordering. `base_interval` (the initial interval length) and `max_overlap` (the maximum
    number of job windows crossing a boundary) affect only how the work is partitioned.
    """
    growth_factor = max(base_interval // max(max_overlap, 1), MIN_GROWTH)

    def schedule(jobs: DataFrame, slots: DataFrame, interval_length: int) -> DataFrame:
        n_jobs = jobs.count()
        n_tasks = get_task_count(jobs, get_partition_count(jobs, n_jobs, base_interval))
        if n_jobs <= MIN_GROWTH * base_interval:
            return _assign_slots(
                _build_events(jobs.withColumn("stretch", F.lit(0)), slots, F.lit(0), 1)
            )
        slot_interval = F.expr(f"slot div {interval_length}")
        jobs = jobs.withColumn("stretch", F.expr(f"job.release div {interval_length}"))
        is_contained = F.col("stretch") == F.expr(
            f"(job.deadline - 1) div {interval_length}"
        )
        idle_slots = _find_idle_slots(
            _build_events(jobs.where(is_contained), slots, slot_interval, n_tasks)
        )
        crossing_jobs = schedule(
            jobs.where(~is_contained).select("job"),
            idle_slots,
            interval_length * growth_factor,
        )
        jobs = jobs.where(is_contained).unionByName(
            crossing_jobs.select("job", slot_interval.alias("stretch"))
        )
        return _assign_slots(_build_events(jobs, slots, slot_interval, n_tasks))

    return schedule(jobs.select("job"), _find_busy_slots(jobs), base_interval)


def _find_busy_slots(jobs: DataFrame) -> DataFrame:
    """Return the occupied slots, which do not depend on the order in which pending jobs run."""
    ranked = sort_with_measures(
        jobs.select("job.release"), ["release"], rank=RowNumber()
    )
    gaps = ranked.select("rank", (F.col("release") - F.col("rank")).alias("gap"))
    idle_offsets = sort_with_measures(gaps, ["rank"], idle=RunningMax("gap"))
    return settle(
        idle_offsets.select((F.col("rank") + F.col("idle")).alias("slot")), "busy-slots"
    )


def _build_events(
    jobs: DataFrame, slots: DataFrame, slot_interval: Column, n_tasks: int
) -> DataFrame:
    """Return event rows containing either a `job` or a `slot`, repartitioned by `stretch`."""
    slots = slots.withColumn("stretch", slot_interval)
    return jobs.unionByName(slots, allowMissingColumns=True).repartition(
        n_tasks, "stretch"
    )


def _event_order_window() -> WindowSpec:
    """Return a window ordering each interval's events by time, with jobs before slots on ties."""
    event_time = F.coalesce("slot", "job.release")
    return Window.partitionBy("stretch").orderBy(event_time, F.asc_nulls_first("slot"))


def _find_idle_slots(events: DataFrame) -> DataFrame:
    """Return slots with no pending job, where the running slot surplus reaches a new maximum."""
    surplus = F.sum(F.when(F.isnull("slot"), -1).otherwise(1)).over(
        with_cumulative_frame(_event_order_window())
    )
    previous_max = F.max("lead").over(
        _event_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    events = events.withColumn("lead", surplus).withColumn(
        "high", F.greatest(previous_max, F.lit(0))
    )
    return settle(events.where("lead > high").select("slot"), "spare-slots")


def _assign_slots(events: DataFrame) -> DataFrame:
    """Assign jobs, in deadline order, to their interval's first free slot at or after release."""
    earliest_position = (
        F.count("slot").over(with_cumulative_frame(_event_order_window())) + 1
    ).cast("int")
    slot_request = F.when(F.isnull("slot"), F.struct("job", "first"))
    intervals = (
        events.withColumn("first", earliest_position)
        .groupBy("stretch")
        .agg(
            F.sort_array(F.collect_list("slot")).alias("slots"),
            F.sort_array(F.collect_list(slot_request)).alias("bids"),
        )
    )

    def allocate_slot(state: Column, earliest_position: Column) -> Column:
        position = F.position(F.lit("."), state["free"], earliest_position)
        return F.struct(
            F.overlay(state["free"], F.lit("x"), position).alias("free"),
            F.array_append(state["taken"], position).alias("taken"),
        )

    # Track occupancy as one character per slot: strings are far faster to search and copy
    # than arrays.
    initial_state = F.struct(F.repeat(F.lit("."), F.size("slots")), F.array()).cast(
        "struct<free: string, taken: array<int>>"
    )
    positions = F.aggregate("bids.first", initial_state, allocate_slot)["taken"]
    slots = F.transform(positions, lambda position: F.element_at("slots", position))
    assignments = F.arrays_zip(F.col("bids.job").alias("job"), slots.alias("slot"))
    return settle(intervals.select(F.inline(assignments)), "filled-slots")
