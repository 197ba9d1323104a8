"""Ledger completeness checks: lines dropped from reports, duplicate invoices and number gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import fill_nulls_with_zero
from levyline.functions.money import sum_money
from levyline.operators.ledger import Ledger, aggregate_invoice_lines
from levyline.operators.ordering import Lag, sort_with_measures
from levyline.operators.rate_table import with_rate_count
from levyline.operators.relational import broadcast_if_small, join_summary, union_all
from levyline.sources.scratch import checkpoint, stash

LINE_CLASSES = [
    "NO_INVOICE",
    "NO_CUSTOMER",
    "NO_JURISDICTION",
    "NO_PRODUCT",
    "NO_RATE",
    "ONE_RATE",
    "MANY_RATES",
]

# An uppercase series prefix, a hyphen and a sequence number that fits in a bigint.
INVOICE_NO_PATTERN = r"\A[A-Z]+-[0-9]{1,18}\z"

DUPLICATE_INVOICE_KEY = ["customer_id", "jurisdiction_id", "txn_date", "fingerprint"]
ITEM_COLUMNS = ["product_id", "quantity", "unit_price"]


def invoice_register(ledger: Ledger) -> DataFrame:
    """Return every invoice, left-joined to its customer, locality and line totals."""
    localities = ledger.jurisdictions.select("jurisdiction_id", "locality")
    return (
        ledger.invoices.join(
            aggregate_invoice_lines(ledger.invoice_lines), "transaction_id", "left"
        )
        .join(ledger.customers, "customer_id", "left")
        .join(broadcast_if_small(localities), "jurisdiction_id", "left")
        .select(
            *ledger.invoices.columns,
            "customer_name",
            "locality",
            *fill_nulls_with_zero("line_count", "invoice_amount", "tax_collected"),
        )
    )


def detail_tie_out(ledger: Ledger) -> DataFrame:
    """Reconcile all lines with the detail view, identifying dropped, unrated and duplicated ones.

    Returns one row per class in `LINE_CLASSES`, with totals from both the ledger and the view.
    """

    def select_flagged_keys(
        parent_df: DataFrame, key: str, flag_column: str
    ) -> DataFrame:
        return parent_df.select(key, F.lit(True).alias(flag_column))

    jurisdictions = select_flagged_keys(
        ledger.jurisdictions, "jurisdiction_id", "has_jurisdiction"
    )
    headers = ledger.invoices.join(
        select_flagged_keys(ledger.customers, "customer_id", "has_customer"),
        "customer_id",
        "left",
    ).join(broadcast_if_small(jurisdictions), "jurisdiction_id", "left")
    categories = broadcast_if_small(
        ledger.products.select("product_id", "tax_category")
    )
    lines = ledger.invoice_lines.join(headers, "transaction_id", "left").join(
        categories, "product_id", "left"
    )
    drop_reason = (
        F.when(F.col("txn_date").isNull(), "NO_INVOICE")
        .when(F.col("has_customer").isNull(), "NO_CUSTOMER")
        .when(F.col("has_jurisdiction").isNull(), "NO_JURISDICTION")
        .when(F.col("tax_category").isNull(), "NO_PRODUCT")
    )
    subtotals = (
        with_rate_count(lines, ledger.tax_rates)
        .groupBy(drop_reason.alias("dropped_as"), "num_rates")
        .agg(
            F.count("*").alias("lines"),
            tax.sales_total().alias("amount"),
            sum_money("tax_collected").alias("tax"),
        )
    )
    rate_class = (
        F.when(F.col("num_rates") == 0, "NO_RATE")
        .when(F.col("num_rates") == 1, "ONE_RATE")
        .otherwise("MANY_RATES")
    )
    fan_out = F.when(
        F.col("dropped_as").isNull(), F.greatest("num_rates", F.lit(1))
    ).otherwise(0)
    class_totals = subtotals.groupBy(
        F.coalesce("dropped_as", rate_class).alias("line_class")
    ).agg(
        F.sum("lines").alias("num_lines"),
        sum_money("amount").alias("sales"),
        sum_money("tax").alias("tax_collected"),
        F.sum(F.col("lines") * fan_out).alias("detail_rows"),
        sum_money(F.col("amount") * fan_out).alias("detail_sales"),
    )
    classes = ledger.spark.range(1).select(
        F.explode(F.lit(LINE_CLASSES)).alias("line_class")
    )
    return classes.join(class_totals, "line_class", "left").select(
        "line_class", *fill_nulls_with_zero(*class_totals.columns[1:])
    )


def invoice_number_gaps(ledger: Ledger) -> DataFrame:
    """Find the ranges of missing numbers in each invoice series, ignoring malformed numbers."""
    numbers = ledger.invoices.where(
        F.col("invoice_no").rlike(INVOICE_NO_PATTERN)
    ).select(
        F.substring_index("invoice_no", "-", 1).alias("series"),
        F.substring_index("invoice_no", "-", -1).try_cast("bigint").alias("number"),
    )
    return (
        sort_with_measures(
            numbers, ["series", "number"], before=Lag("number", within=("series",))
        )
        .select(
            "series",
            (F.col("before") + 1).alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
            (F.col("number") - F.col("before") - 1).alias("missing_count"),
        )
        .where(F.col("missing_count") > 0)
    )


def duplicate_invoices(ledger: Ledger) -> DataFrame:
    """Find duplicate invoices: those with the same customer, jurisdiction, date and lines.

    Lines are compared as a multiset of product, quantity and price, and the lowest id is the
    original. Candidates are grouped by fingerprint, then compared item by item with the first
    invoice in their group, so a hash collision cannot produce a false positive.
    """
    fingerprints = ledger.invoice_lines.groupBy("transaction_id").agg(
        _fingerprint().alias("fingerprint")
    )
    candidates = _group_by_fingerprint(
        ledger.invoices.join(fingerprints, "transaction_id")
    )
    items = stash(
        ledger.invoice_lines.join(candidates, "transaction_id", "left_semi")
        .groupBy("transaction_id", *ITEM_COLUMNS)
        .agg(
            F.count("*").alias("times"),
            sum_money("tax_collected").alias("tax_collected"),
        ),
        "suspect-items",
    )
    confirmed = []
    while True:
        false_positives = checkpoint(_find_false_duplicates(candidates, items))
        confirmed.append(
            candidates.join(false_positives, "transaction_id", "left_anti")
        )
        if false_positives.isEmpty():
            break
        # False positives differ from their group's first invoice but may duplicate each other.
        candidates = _group_by_fingerprint(
            candidates.join(false_positives, "transaction_id", "left_semi")
        )
    amounts = items.groupBy("transaction_id").agg(
        sum_money(tax.line_amount() * F.col("times")).alias("invoice_amount"),
        sum_money("tax_collected").alias("tax_collected"),
    )
    return (
        union_all(confirmed)
        .where(F.col("transaction_id") != F.col("original_transaction_id"))
        .select("transaction_id", "invoice_no", "original_transaction_id")
        .join(amounts, "transaction_id")
    )


def _fingerprint() -> Column:
    """Return an order-independent aggregate hash of the lines, without collecting them."""
    item_hash = F.xxhash64(*ITEM_COLUMNS)
    return F.xxhash64(
        F.count("*"),
        F.bit_xor(item_hash),
        F.min(item_hash),
        F.sum(F.shiftright(item_hash, 48)),
    )


def _group_by_fingerprint(invoices: DataFrame) -> DataFrame:
    """Return invoices that share a `DUPLICATE_INVOICE_KEY`, each with its group's lowest id."""
    invoices = invoices.select("transaction_id", "invoice_no", *DUPLICATE_INVOICE_KEY)
    groups = (
        invoices.groupBy(*DUPLICATE_INVOICE_KEY)
        .agg(
            F.min("transaction_id").alias("original_transaction_id"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") > 1)
        .drop("size")
    )
    return stash(
        join_summary(invoices, groups, DUPLICATE_INVOICE_KEY), "suspect-invoices"
    )


def _find_false_duplicates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ids of candidates whose items differ from those of their presumed original."""
    originals = items.select(
        F.col("transaction_id").alias("original_transaction_id"), *ITEM_COLUMNS, "times"
    )
    original_counts = originals.groupBy("original_transaction_id").agg(
        F.count("*").alias("original_items")
    )
    match_counts = (
        items.join(
            candidates.select("transaction_id", "original_transaction_id"),
            "transaction_id",
        )
        .join(originals.withColumn("shared", F.lit(True)), originals.columns, "left")
        .groupBy("transaction_id", "original_transaction_id")
        .agg(F.count("*").alias("items"), F.count("shared").alias("shared"))
    )
    return (
        join_summary(match_counts, original_counts, ["original_transaction_id"])
        .where(F.col("shared") < F.greatest("items", "original_items"))
        .select("transaction_id")
    )
