"""Check that each exempt sale is supported by a certificate valid on the sale date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import any_of, fill_nulls_with_zero
from levyline.functions.dates import in_date_range
from levyline.operators.coverage import (
    HOLDER_KEY,
    SALE_DAY_KEY,
    get_candidate_certificates,
    cover_spans,
    get_exempt_sale_days,
    filter_uncovered,
)
from levyline.operators.ledger import Ledger, aggregate_invoice_lines
from levyline.operators.relational import join_summary

# Risk flags of the certificate audit.
NO_CERTIFICATE = "NO CERTIFICATE ON FILE"
EXPIRED_CERTIFICATE = "CERTIFICATE EXPIRED"

# The exemption type that each customer type may claim.
EXEMPTION_TYPE_BY_CUSTOMER_TYPE = {
    "RESELLER": "RESALE",
    "NONPROFIT": "NONPROFIT",
    "GOVERNMENT": "GOVERNMENT",
}


def exemption_certificate_audit(ledger: Ledger) -> DataFrame:
    """Find exempt invoices with no certificate issued by the sale date, or with an expired one.

    Every expired certificate is listed with the full invoice amount, even if a renewal covers
    the sale, so the amounts must not be summed. `exempt_invoice_support` accounts for renewals.
    """
    sale_days = get_exempt_sale_days(ledger.invoices)
    certificates = ledger.exemption_certificates
    first_issue_dates = certificates.groupBy(*HOLDER_KEY).agg(
        F.min("issued_date").alias("first_issued")
    )
    undocumented = sale_days.join(first_issue_dates, HOLDER_KEY, "left").where(
        F.col("first_issued").isNull() | (F.col("first_issued") > F.col("txn_date"))
    )
    expiring = certificates.where(F.col("expiry_date").isNotNull()).withColumn(
        "lapsed_from", F.greatest("issued_date", F.date_add("expiry_date", 1))
    )
    # Join on distinct dates first to limit fan-out, so certificates are joined to invoices only
    # where they produce an output row.
    lapse_key = [*HOLDER_KEY, "lapsed_from"]
    expired = (
        sale_days.join(expiring.select(*lapse_key).distinct(), HOLDER_KEY)
        .where(F.col("lapsed_from") <= F.col("txn_date"))
        .join(expiring, lapse_key)
    )
    flagged_days = expired.withColumn(
        "risk_flag", F.lit(EXPIRED_CERTIFICATE)
    ).unionByName(
        undocumented.withColumn("risk_flag", F.lit(NO_CERTIFICATE)),
        allowMissingColumns=True,
    )
    flagged_sales = ledger.state_invoices.where(tax.is_exempt_sale()).join(
        flagged_days, SALE_DAY_KEY
    )
    return (
        ledger.with_customer(flagged_sales)
        .select(
            "invoice_no",
            "customer_name",
            "customer_type",
            "state_code",
            "txn_date",
            "certificate_no",
            "expiry_date",
            "risk_flag",
            F.col("invoice_amount").alias("exempt_sales_at_risk"),
        )
        .orderBy(F.desc("exempt_sales_at_risk"), "invoice_no", "certificate_no")
    )


def exempt_invoice_support(ledger: Ledger) -> DataFrame:
    """Match each exempt invoice to its supporting certificate, or else the closest invalid one.

    COVERED selects the latest issued valid certificate, EXPIRED the most recently expired and
    ISSUED_LATER the first issued after the sale. Ties go to the highest `certificate_id`.
    """
    certificates = get_candidate_certificates(
        ledger.exemption_certificates, F.max
    ).withColumn(
        "id_order",
        F.cume_dist().over(Window.partitionBy(*HOLDER_KEY).orderBy("certificate_id")),
    )
    days_since_issue = F.datediff("txn_date", "issued_date")
    days_since_expiry = F.datediff("txn_date", "expiry_date")
    days_by_status = {
        "COVERED": F.when(
            in_date_range("txn_date", "issued_date", "expiry_date"), days_since_issue
        ),
        "EXPIRED": F.when(days_since_issue >= 0, days_since_expiry),
        "ISSUED_LATER": -days_since_issue,
    }

    def select_closest_certificate(status: str, days: Column) -> Column:
        # `id_order` is in (0, 1], so it only breaks ties between equal day counts.
        best_match = F.struct(
            F.lit(status).alias("status"),
            F.min_by("certificate_id", days - F.col("id_order")).alias(
                "certificate_id"
            ),
            (F.lit(0) if status == "COVERED" else F.min(days)).alias("days_outside"),
        )
        return F.when(F.min(days).isNotNull(), best_match)

    best_per_day = (
        get_exempt_sale_days(ledger.invoices)
        .join(certificates, HOLDER_KEY)
        .groupBy(*SALE_DAY_KEY)
        .agg(
            F.coalesce(
                *[select_closest_certificate(*case) for case in days_by_status.items()]
            ).alias("best")
        )
    )
    exempt_invoices = ledger.invoices.where(tax.is_exempt_sale())
    return join_summary(exempt_invoices, best_per_day, SALE_DAY_KEY, "left").select(
        "transaction_id",
        "invoice_no",
        F.coalesce("best.status", F.lit("NO_CERTIFICATE")).alias("status"),
        "best.certificate_id",
        "best.days_outside",
    )


def exemption_type_mismatches(ledger: Ledger) -> DataFrame:
    """Find exempt invoices whose valid certificates are all of a type the customer cannot claim.

    Reports the valid certificate with the lowest `certificate_id`.
    """
    type_matches = any_of(
        (F.col("customer_type") == customer_type)
        & (F.col("exemption_type") == exemption_type)
        for customer_type, exemption_type in EXEMPTION_TYPE_BY_CUSTOMER_TYPE.items()
    )
    certificates = ledger.with_customer(ledger.exemption_certificates)
    mismatched_certs = certificates.where(~type_matches)
    exempt_invoices = ledger.invoices.where(tax.is_exempt_sale())
    candidate_invoices = join_summary(
        exempt_invoices,
        mismatched_certs.select(*HOLDER_KEY).distinct(),
        HOLDER_KEY,
        "left_semi",
    )
    mismatched_days = (
        filter_uncovered(
            get_exempt_sale_days(candidate_invoices),
            cover_spans(certificates.where(type_matches)),
        )
        .join(get_candidate_certificates(mismatched_certs, F.min), HOLDER_KEY)
        .where(in_date_range("txn_date", "issued_date", "expiry_date"))
        .groupBy(*SALE_DAY_KEY)
        .agg(F.min("certificate_id").alias("certificate_id"))
        .join(mismatched_certs.drop(*HOLDER_KEY), "certificate_id")
    )
    return (
        exempt_invoices.join(mismatched_days, SALE_DAY_KEY)
        .join(aggregate_invoice_lines(ledger.invoice_lines), "transaction_id", "left")
        .select(
            "transaction_id",
            "invoice_no",
            "customer_type",
            "certificate_no",
            "exemption_type",
            *fill_nulls_with_zero("invoice_amount"),
        )
    )
