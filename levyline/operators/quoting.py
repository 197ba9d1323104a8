"""Quote tax for new sales from rates and certificates alone, with the basis for each quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.columns import all_of
from levyline.functions.dates import in_date_range
from levyline.functions.money import round_to_cents
from levyline.operators.coverage import (
    HOLDER_KEY,
    SALE_DAY_KEY,
    get_candidate_certificates,
)
from levyline.operators.ledger import RATE_KEYS, join_rates
from levyline.operators.relational import broadcast_if_small, join_summary
from levyline.schema import BILLING_FEED, RATE
from levyline.sources.tables import TaxTables

SALE_INPUT_COLUMNS = [
    "customer_id",
    "jurisdiction_id",
    "product_id",
    "txn_date",
    "quantity",
    "unit_price",
]
QUOTE_COLUMNS = ["basis", "certificate_id", "applied_rate", "tax_to_charge"]

RATE_DAY_KEYS = [*RATE_KEYS, "txn_date"]


def quote_tax(sales: DataFrame, tables: TaxTables) -> DataFrame:
    """Add `QUOTE_COLUMNS` to any DataFrame with `SALE_INPUT_COLUMNS`, returning one row per sale.

    `basis` is the first match among INVALID (null input, quantity below 1 or negative price),
    UNKNOWN_ID, EXEMPT (a certificate is valid on the transaction date), NO_RATE, RATE_CONFLICT
    (the effective rates disagree), NOT_TAXABLE and TAXED. Exempt sales get the most recently
    issued valid certificate, with ties broken by the highest id. Rate and tax are 0 for exempt
    or non-taxable sales, and null when they cannot be determined.
    """
    input_cols = [
        F.col(name).cast(BILLING_FEED.struct[name].dataType)
        for name in SALE_INPUT_COLUMNS
    ]
    typed_sales = sales.drop(*QUOTE_COLUMNS).select(
        F.struct("*").alias("sale"), *input_cols
    )
    categories = tables.products.select("product_id", "tax_category")
    enriched = categorized = typed_sales.join(
        broadcast_if_small(categories), "product_id", "left"
    )
    for key, dimension in zip(HOLDER_KEY, (tables.customers, tables.jurisdictions)):
        known_ids = dimension.select(key, F.lit(True).alias(f"known_{key}"))
        enriched = enriched.join(broadcast_if_small(known_ids), key, "left")
    enriched = join_summary(
        enriched, _look_up_daily_certificates(typed_sales, tables), SALE_DAY_KEY, "left"
    )
    enriched = join_summary(
        enriched, _look_up_daily_rates(categorized, tables), RATE_DAY_KEYS, "left"
    )

    has_all_inputs = all_of(map(F.isnotnull, SALE_INPUT_COLUMNS))
    has_known_ids = all_of(
        map(F.isnotnull, ["tax_category", *(f"known_{key}" for key in HOLDER_KEY)])
    )
    basis = F.col("basis")
    rate = F.col("applied_rate")
    return (
        enriched.withColumn(
            "basis",
            F.when(
                ~has_all_inputs | (F.col("quantity") < 1) | (F.col("unit_price") < 0),
                "INVALID",
            )
            .when(~has_known_ids, "UNKNOWN_ID")
            .when(F.isnotnull("certificate_id"), "EXEMPT")
            .when(F.isnull("rates_agree"), "NO_RATE")
            .when(~F.col("rates_agree"), "RATE_CONFLICT")
            .when(F.col("is_taxable") == 0, "NOT_TAXABLE")
            .otherwise("TAXED"),
        )
        .withColumn(
            "applied_rate",
            F.when(basis == "TAXED", F.col("combined_rate"))
            .when(basis.isin("EXEMPT", "NOT_TAXABLE"), 0)
            .cast(RATE),
        )
        .select(
            "sale.*",
            basis,
            F.when(basis == "EXEMPT", F.col("certificate_id")).alias("certificate_id"),
            rate,
            round_to_cents(F.col("quantity") * F.col("unit_price") * rate).alias(
                "tax_to_charge"
            ),
        )
    )


def _look_up_daily_certificates(sales: DataFrame, tables: TaxTables) -> DataFrame:
    latest_certificate = F.max(F.struct("issued_date", "certificate_id"))
    return (
        sales.select(*SALE_DAY_KEY)
        .distinct()
        .join(
            get_candidate_certificates(tables.exemption_certificates, F.max), HOLDER_KEY
        )
        .where(in_date_range("txn_date", "issued_date", "expiry_date"))
        .groupBy(*SALE_DAY_KEY)
        .agg(latest_certificate["certificate_id"].alias("certificate_id"))
    )


def _look_up_daily_rates(sales: DataFrame, tables: TaxTables) -> DataFrame:
    rate_cols = ["is_taxable", "combined_rate"]
    return (
        join_rates(
            sales.select(*RATE_DAY_KEYS).distinct(), tables.tax_rates, how="inner"
        )
        .groupBy(*RATE_DAY_KEYS)
        .agg(
            *[F.min(name).alias(name) for name in rate_cols],
            all_of(F.min(name) == F.max(name) for name in rate_cols).alias(
                "rates_agree"
            ),
        )
    )
