"""Upserts of staged tax returns as amendments: a period's latest submission replaces its values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import any_of, fill_nulls_with_zero
from levyline.functions.rules import missing_values, values_out_of_range
from levyline.operators import merging
from levyline.operators.admission import UNREADABLE
from levyline.operators.staging import parse_records
from levyline.schema import TAX_RETURNS
from levyline.sources.tables import TaxTables


def staged_returns(tables: TaxTables) -> DataFrame:
    """Parse the staged records that target the tax returns table."""
    staged = tables.staged_rows.where(F.col("target_table") == TAX_RETURNS.name)
    return parse_records(staged, [TAX_RETURNS], keep_payload=True)


def validate_submissions(records: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Flatten `staged_returns` into typed columns and add a rejection `reason`, null if valid."""
    submissions = records.select("*", f"{TAX_RETURNS.name}.*")
    reason = (
        F.when(F.col(TAX_RETURNS.name).isNull(), UNREADABLE)
        .when(any_of(missing_values(TAX_RETURNS).values()), merging.MISSING_VALUE)
        .when(any_of(values_out_of_range(TAX_RETURNS).values()), merging.BAD_PERIOD)
        .when(~F.col("jurisdiction_known"), merging.UNKNOWN_JURISDICTION)
    )
    return merging.mark_known_jurisdiction(submissions, jurisdictions).select(
        "record_id",
        "received_at",
        "payload",
        *TAX_RETURNS.columns[1:],
        reason.alias("reason"),
    )


def upsert_returns(returns: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert valid `submissions` into `returns`, keeping the prior amount as `previous_remitted`.

    Existing periods keep their `return_id` regardless of the submitted value. New periods are
    assigned one.
    """
    period_key = list(TAX_RETURNS.second_key)
    amendments = submissions.groupBy(*period_key).agg(
        F.max(F.struct("received_at", "record_id", "tax_remitted", "filed_date")).alias(
            "latest"
        ),
        F.count("*").alias("submissions"),
    )
    is_amended = F.col("latest").isNotNull()
    merged = returns.join(amendments, period_key, "full").select(
        *period_key,
        "return_id",
        *[
            F.when(is_amended, F.col("latest")[name]).otherwise(F.col(name)).alias(name)
            for name in ("tax_remitted", "filed_date")
        ],
        F.col("tax_remitted").alias("previous_remitted"),
        *fill_nulls_with_zero("submissions"),
    )
    return merging.fill_missing_primary_keys(merged, returns, TAX_RETURNS)
