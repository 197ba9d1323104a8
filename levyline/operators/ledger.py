"""The tax tables and the shared derived views that most reports are built on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import tax
from levyline.functions.columns import ColumnOrName, all_of
from levyline.functions.dates import in_date_range
from levyline.functions.money import sum_money
from levyline.operators.coverage import cover_spans, mark_covered, filter_uncovered
from levyline.operators.relational import (
    broadcast_if_small,
    hint_shuffle_hash_if_small,
    is_small,
)
from levyline.sources.tables import TaxTables

# A rate applies to one category in one jurisdiction. Localities never fall back to the state rate.
RATE_KEYS = ["jurisdiction_id", "tax_category"]

DETAIL_COLUMNS = [
    "transaction_id",
    "invoice_no",
    "txn_date",
    "exemption_applied",
    "customer_id",
    "customer_name",
    "customer_type",
    "jurisdiction_id",
    "state_code",
    "product_id",
    "sku",
    "tax_category",
    "line_id",
    "quantity",
    "unit_price",
    "line_amount",
    "tax_collected",
    "is_taxable",
    "combined_rate",
]


class Ledger(TaxTables):
    """The tax tables with their shared views.

    The views are lazy plans, pruned by Spark to what a report reads. A job that runs many
    reports can assign a materialized DataFrame to a view so that every report reuses it.
    """

    detail_is_saved = False

    @cached_property
    def sold_lines(self) -> DataFrame:
        """Invoice lines inner-joined to their invoice, customer, jurisdiction and product.

        `state_code` is the ship-to state and `home_state` is the customer's state. `unit_price`
        is the sale price and `list_price` is the product's catalog price.
        """
        lines = self._priced_lines()
        headers = hint_shuffle_hash_if_small(self._headers(self.invoices))
        if is_small(self.products):
            return self.with_product(lines.join(headers, "transaction_id"))
        # Join on the invoice key last so that per-invoice aggregations need no extra shuffle.
        return self.with_product(lines).join(headers, "transaction_id")

    @cached_property
    def detail(self) -> DataFrame:
        """`sold_lines` left-joined to every rate in effect on the transaction date."""
        return join_rates(self.sold_lines, self.tax_rates)

    @cached_property
    def covered_detail(self) -> DataFrame:
        """`detail` with a `covered` flag for exempt sales with a certificate valid that day."""
        exempt = mark_covered(
            self.invoices.where(tax.is_exempt_sale()), self.cover_spans
        )
        non_exempt = self.invoices.where(~tax.is_exempt_sale()).withColumn(
            "covered", F.lit(False)
        )
        return self.replace(invoices=exempt.unionByName(non_exempt)).detail

    @cached_property
    def cover_spans(self) -> DataFrame:
        """Contiguous date ranges of certificate coverage per customer and jurisdiction."""
        return cover_spans(self.exemption_certificates)

    @cached_property
    def uncovered_invoices(self) -> DataFrame:
        """Exempt invoices with no valid certificate on the transaction date."""
        return filter_uncovered(
            self.invoices.where(tax.is_exempt_sale()), self.cover_spans
        )

    @cached_property
    def unsupported_detail(self) -> DataFrame:
        """The `detail` rows of `uncovered_invoices` in taxable categories."""
        return self.detail_of(self.uncovered_invoices).where(tax.is_taxable())

    @cached_property
    def invoice_totals(self) -> DataFrame:
        """Invoices inner-joined to their line totals. Other foreign keys are not checked."""
        totals = aggregate_invoice_lines(self.invoice_lines)
        return hint_shuffle_hash_if_small(self.invoices).join(totals, "transaction_id")

    @property
    def state_invoices(self) -> DataFrame:
        """`invoice_totals` inner-joined to the jurisdictions table."""
        return self.invoice_totals.join(
            broadcast_if_small(self.jurisdictions), "jurisdiction_id"
        )

    def sorted_detail(self, *sort_keys: str) -> DataFrame:
        """Return `detail` sorted by the given invoice and line columns.

        Small lookup tables are joined after range partitioning to avoid shuffling their columns.
        """
        if self.detail_is_saved or not is_small(self.tax_rates):
            return self.detail.orderBy(*sort_keys)
        if is_small(self.products):
            headers = hint_shuffle_hash_if_small(self._headers(self.invoices))
            lines = self._priced_lines().join(headers, "transaction_id")
            lines = self.with_product(lines.repartitionByRange(*sort_keys))
        else:
            lines = self.sold_lines.repartitionByRange(*sort_keys)
        return join_rates(lines, self.tax_rates).sortWithinPartitions(*sort_keys)

    def detail_of(self, invoices: DataFrame) -> DataFrame:
        """Build `detail` for a subset of invoices, preserving any extra columns on them.

        The invoices are joined first to filter the lines before the product join.
        """
        headers = broadcast_if_small(self._headers(invoices))
        lines = self._priced_lines().join(headers, "transaction_id")
        return join_rates(self.with_product(lines), self.tax_rates)

    def with_state(self, df: DataFrame) -> DataFrame:
        """Add the jurisdiction's `state_code`, dropping rows with an unknown jurisdiction."""
        states = self.jurisdictions.select("jurisdiction_id", "state_code")
        return df.join(broadcast_if_small(states), "jurisdiction_id")

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add the customer's name, type and `home_state`, dropping rows with an unknown customer."""
        customers = self.customers.withColumnRenamed("state_code", "home_state")
        return df.join(customers, "customer_id")

    def with_product(self, lines: DataFrame) -> DataFrame:
        """Add `sku`, `tax_category` and `list_price`, dropping lines with an unknown product."""
        products = self.products.select(
            "product_id", "sku", "tax_category", F.col("unit_price").alias("list_price")
        )
        return lines.join(broadcast_if_small(products), "product_id")

    def _headers(self, invoices: DataFrame) -> DataFrame:
        return self.with_customer(self.with_state(invoices))

    def _priced_lines(self) -> DataFrame:
        return self.invoice_lines.withColumn("line_amount", tax.line_amount())


def transaction_detail(ledger: Ledger) -> DataFrame:
    """Return invoice lines with their invoice, customer, jurisdiction, product and effective rate.

    Overlapping rate periods intentionally duplicate a line so that the data issue stays visible.
    """
    return ledger.detail.select(*DETAIL_COLUMNS)


def aggregate_invoice_lines(lines: DataFrame) -> DataFrame:
    """Compute `line_count`, `invoice_amount` and `tax_collected` per `transaction_id`."""
    return lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        tax.sales_total().alias("invoice_amount"),
        sum_money("tax_collected").alias("tax_collected"),
    )


def compute_subtotals(detail: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Count `lines` and sum `line_amount` and `tax_collected` per group.

    Unrounded tax is linear in the amount, so when the rate is a grouping key, tax can be
    computed on the subtotals instead of on every line.
    """
    return detail.groupBy(*group_keys).agg(
        F.count("*").alias("lines"),
        sum_money("line_amount").alias("line_amount"),
        sum_money("tax_collected").alias("tax_collected"),
    )


def join_rates(
    sales: DataFrame,
    rates: DataFrame,
    join_keys: Sequence[str] = RATE_KEYS,
    period: tuple[str, str] = ("effective_from", "effective_to"),
    how: str = "left",
) -> DataFrame:
    """Join `sales` to `rates` on `join_keys` where `txn_date` falls within the rate's `period`."""
    key_aliases = {key: f"_rate_{key}" for key in join_keys}
    condition = all_of(
        F.col(key) == F.col(key_aliases[key]) for key in join_keys
    ) & in_date_range("txn_date", *period)
    lookup = broadcast_if_small(rates.withColumnsRenamed(key_aliases))
    return sales.join(lookup, condition, how).drop(*key_aliases.values())
