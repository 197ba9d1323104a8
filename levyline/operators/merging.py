"""Shared change log operators: quarantine invalid changes and merge valid ones into a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions.columns import coalesce_zero
from levyline.operators.ordering import RunningSum, sort_with_measures
from levyline.operators.relational import broadcast_if_small, is_small
from levyline.schema import Table
from levyline.sources.scratch import COMPACT_PARQUET_OPTIONS, stash

UPSERT = "UPSERT"

# Values of a merged row's `origin` column.
KEPT = "KEPT"
UPDATED = "UPDATED"
INSERTED = "INSERTED"

# Quarantine reason codes.
MISSING_VALUE = "MISSING_VALUE"
BAD_TYPE = "BAD_TYPE"
BAD_AMOUNT = "BAD_AMOUNT"
BAD_PERIOD = "BAD_PERIOD"
UNKNOWN_JURISDICTION = "UNKNOWN_JURISDICTION"


def usable(validated_changes: DataFrame) -> DataFrame:
    """Return the changes that passed validation (those with a null `reason`)."""
    return validated_changes.where(F.col("reason").isNull()).drop("reason")


def get_quarantined_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the rejected changes with their `reason`, deduplicating repeated deliveries."""
    return validated_changes.where(F.col("reason").isNotNull()).distinct()


def is_upsert() -> Column:
    return F.col("change_type") == UPSERT


def apply_changes(target: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Merge `changes` (at most one per primary key) into `target`, adding each row's `origin`.

    An upsert replaces the whole row or inserts it. Any other `change_type` deletes it. The keys
    of a small change set are broadcast to avoid shuffling the target.
    """
    if table.sort_key and not is_small(changes):
        return _apply_changes_sorted(
            target, stash(changes, "decisions", **COMPACT_PARQUET_OPTIONS), table
        )
    key = table.primary_key
    changed_keys = broadcast_if_small(changes.select(key))
    unchanged = target.join(changed_keys, key, "left_anti").select(
        *table.columns, F.lit(KEPT).alias("origin")
    )
    return unchanged.unionByName(
        _build_upsert_rows(changes, target.join(changed_keys, key, "left_semi"), table)
    )


def _apply_changes_sorted(
    target: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Apply changes with one full-row shuffle that also range-partitions for a sorted write.

    Each updated or deleted row gets a tombstone with the same sort key and a null `origin`,
    so both end up in the same partition.
    """
    key = table.primary_key
    tombstones = target.select(*table.sort_key).join(
        changes.select(key), key, "left_semi"
    )
    tombstones = stash(tombstones, "outdated-rows", **COMPACT_PARQUET_OPTIONS)
    origin = F.col("origin")
    return (
        target.select(*table.columns, F.lit(KEPT).alias("origin"))
        .unionByName(_build_upsert_rows(changes, tombstones, table))
        .unionByName(tombstones, allowMissingColumns=True)
        .repartitionByRange(*table.sort_key)
        .withColumn(
            "marked",
            F.bool_or(origin.isNull()).over(Window.partitionBy(*table.sort_key)),
        )
        .where(~F.col("marked") | (origin != KEPT))
        .drop("marked")
    )


def _build_upsert_rows(
    changes: DataFrame, matched_rows: DataFrame, table: Table
) -> DataFrame:
    matched_keys = matched_rows.select(
        table.primary_key, F.lit(UPDATED).alias("origin")
    )
    return (
        changes.where(is_upsert())
        .join(matched_keys, table.primary_key, "left")
        .select(*table.columns, F.coalesce("origin", F.lit(INSERTED)).alias("origin"))
    )


def fill_missing_primary_keys(
    merged: DataFrame, target: DataFrame, table: Table
) -> DataFrame:
    """Fill null primary keys in `second_key` order, incrementing from the maximum in `target`."""
    key = table.primary_key
    numbered = sort_with_measures(
        merged.withColumn("is_new", F.col(key).isNull().cast("int")),
        table.second_key,
        new_so_far=RunningSum("is_new"),
    )
    max_key = target.agg(coalesce_zero(F.max(key))).scalar()
    return numbered.withColumn(
        key, F.coalesce(key, max_key + F.col("new_so_far"))
    ).select(*merged.columns)


def mark_known_jurisdiction(df: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add a `jurisdiction_known` flag that is true when the id exists in `jurisdictions`."""
    known_ids = jurisdictions.select(
        "jurisdiction_id", F.lit(True).alias("jurisdiction_known")
    )
    return df.join(known_ids, "jurisdiction_id", "left").fillna(
        {"jurisdiction_known": False}
    )
