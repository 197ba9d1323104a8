"""Match sales to exemption certificates without joining every invoice to every certificate.

Both tables can be heavily skewed by customer. For boolean coverage checks, certificates are
merged into disjoint spans. When a specific certificate must be identified, invoices are
deduplicated to distinct sale dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import ColumnOrName
from levyline.functions.dates import in_date_range
from levyline.operators.ordering import with_cumulative_frame
from levyline.operators.periods import merge_periods
from levyline.operators.relational import join_summary

# A certificate applies to one customer in one jurisdiction.
HOLDER_KEY = ["customer_id", "jurisdiction_id"]
SALE_DAY_KEY = [*HOLDER_KEY, "txn_date"]


def cover_spans(
    certificates: DataFrame, holder_key: Sequence[str] = HOLDER_KEY
) -> DataFrame:
    """Return each holder's contiguous coverage spans, in the `merge_periods` output schema."""
    return merge_periods(certificates, holder_key, "issued_date", "expiry_date")


def mark_covered(
    invoices: DataFrame,
    spans: DataFrame,
    flag_column: str = "covered",
    holder_key: Sequence[str] = HOLDER_KEY,
) -> DataFrame:
    """Add a boolean `flag_column` that is true if the sale date is in one of the `cover_spans`."""
    in_span = in_date_range("txn_date", "first_day", "last_day")
    return join_summary(invoices, spans, holder_key, "left", in_span).select(
        *invoices.columns, F.col("first_day").isNotNull().alias(flag_column)
    )


def filter_uncovered(
    df: DataFrame, spans: DataFrame, date_column: ColumnOrName = "txn_date"
) -> DataFrame:
    """Return the rows whose `date_column` falls outside all of their holder's `cover_spans`."""
    in_span = in_date_range(date_column, "first_day", "last_day")
    return join_summary(df, spans, HOLDER_KEY, "left_anti", in_span)


def get_exempt_sale_days(invoices: DataFrame) -> DataFrame:
    """Return the distinct exempt sale dates for each holder."""
    return invoices.where(tax.is_exempt_sale()).select(*SALE_DAY_KEY).distinct()


def get_candidate_certificates(
    certificates: DataFrame, tie_breaker: Callable[[str], Column]
) -> DataFrame:
    """Return certificates that could be selected when `tie_breaker` (min or max) picks among ids.

    A certificate is pruned if a preferred one has the same issue date and expires no earlier.
    This leaves each holder at most one per (issue, expiry) date pair, and usually a few per issue
    date, so the join to sale dates is bounded by date cardinality rather than row count.
    """
    expiry_window = Window.partitionBy(*HOLDER_KEY, "issued_date").orderBy(
        F.desc_nulls_first("expiry_date")
    )
    return (
        certificates.groupBy(*HOLDER_KEY, "issued_date", "expiry_date")
        .agg(tie_breaker("certificate_id").alias("certificate_id"))
        .withColumn(
            "best_so_far",
            tie_breaker("certificate_id").over(with_cumulative_frame(expiry_window)),
        )
        .where(F.col("certificate_id") == F.col("best_so_far"))
        .drop("best_so_far")
    )
