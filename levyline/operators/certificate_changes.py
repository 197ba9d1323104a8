"""Merge the certificate change log, build version history and compute the tax exposure impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import any_of
from levyline.functions.money import sum_and_round
from levyline.functions.rules import missing_values
from levyline.operators import merging
from levyline.operators.coverage import cover_spans, mark_covered
from levyline.operators.ledger import Ledger
from levyline.operators.ordering import Lead, Lag, RunningSum, sort_with_measures
from levyline.operators.relational import get_latest_per_key
from levyline.schema import CERTIFICATE_CHANGES, EXEMPTION_CERTIFICATES

DELETE = "DELETE"

# Sort key for changes; greater values are more recent.
CHANGE_ORDER = ["changed_at", "change_id"]


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, null for valid changes. Deletes require only the id."""
    has_missing_values = any_of(missing_values(CERTIFICATE_CHANGES).values())
    missing_id_or_type = (
        F.col("certificate_id").isNull() | F.col("change_type").isNull()
    )
    return changes.withColumn(
        "reason",
        F.when(
            missing_id_or_type | (merging.is_upsert() & has_missing_values),
            merging.MISSING_VALUE,
        ).when(~F.col("change_type").isin(merging.UPSERT, DELETE), merging.BAD_TYPE),
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return merging.usable(validate_changes(changes))


def latest_changes(changes: DataFrame) -> DataFrame:
    return get_latest_per_key(changes, ["certificate_id"], CHANGE_ORDER)


def to_initial_upserts(certificates: DataFrame) -> DataFrame:
    """Convert stored certificates to upserts with null timestamps, so they sort before the log."""
    null_order_columns = {
        field.name: F.lit(None).cast(field.type)
        for field in CERTIFICATE_CHANGES.fields
        if field.name in CHANGE_ORDER
    }
    return certificates.withColumns(
        {**null_order_columns, "change_type": F.lit(merging.UPSERT)}
    ).select(*CERTIFICATE_CHANGES.columns)


def apply_certificate_changes(ledger: Ledger) -> DataFrame:
    """Return the certificates after applying the latest valid change for each."""
    changes = latest_changes(filter_valid_changes(ledger.certificate_changes))
    return merging.apply_changes(
        ledger.exemption_certificates, changes, EXEMPTION_CERTIFICATES
    )


def certificate_versions(ledger: Ledger) -> DataFrame:
    """Build the SCD Type 2 history of each certificate.

    Changes with the same timestamp are deduplicated to the last one, and no-op changes create
    no version. `valid_from` is null for stored rows, and `valid_to` is null for current versions.
    """
    value_columns = EXEMPTION_CERTIFICATES.columns[1:]
    partition_key = ("certificate_id",)
    sort_key = ["certificate_id", "changed_at"]
    # `image` is the row after the change, or null for a delete.
    row_images = (
        get_latest_per_key(
            filter_valid_changes(ledger.certificate_changes), sort_key, ["change_id"]
        )
        .unionByName(to_initial_upserts(ledger.exemption_certificates))
        .select(
            *sort_key,
            F.when(merging.is_upsert(), F.struct(*value_columns)).alias("image"),
        )
    )
    changed_images = (
        sort_with_measures(
            row_images, sort_key, before=Lag("image", within=partition_key)
        )
        .where(~F.col("image").eqNullSafe(F.col("before")))
        .select(
            *sort_key, "image", F.col("image").isNotNull().cast("int").alias("on_file")
        )
    )
    return (
        sort_with_measures(
            changed_images,
            sort_key,
            version_no=RunningSum("on_file", within=partition_key),
            valid_to=Lead("changed_at", within=partition_key),
        )
        .where(F.col("image").isNotNull())
        .select(
            "certificate_id",
            F.col("version_no").cast("int"),
            "image.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def certificate_change_impact(ledger: Ledger) -> DataFrame:
    """Compute the exemption exposure removed and added by the change log, per state."""
    exempt_invoices = ledger.invoices.where(tax.is_exempt_sale())
    exempt_invoices = mark_covered(exempt_invoices, ledger.cover_spans, "was_covered")
    exempt_invoices = mark_covered(
        exempt_invoices, cover_spans(apply_certificate_changes(ledger)), "now_covered"
    )
    was_covered = F.col("was_covered")
    now_covered = F.col("now_covered")
    return (
        ledger.detail_of(exempt_invoices)
        .where(tax.is_taxable())
        .groupBy("state_code")
        .agg(
            sum_and_round(tax.statutory_tax(), where=~was_covered).alias(
                "exposure_before"
            ),
            sum_and_round(tax.statutory_tax(), where=~now_covered).alias(
                "exposure_after"
            ),
            sum_and_round(tax.statutory_tax(), where=~was_covered & now_covered).alias(
                "cured"
            ),
            sum_and_round(tax.statutory_tax(), where=was_covered & ~now_covered).alias(
                "added"
            ),
        )
    )
