"""The tax rules, as expressions over the line detail columns.

Flags are plain integers. A value other than 0 or 1 is neither true nor false, so each rule
tests for an explicit value instead of negating another rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.columns import ColumnOrName, column
from levyline.functions.money import round_to_cents, to_cents, from_cents

# Labels for incorrectly taxed lines, as they appear in reports and alerts.
UNDER_COLLECTED = "UNDER-COLLECTED (liability)"
OVER_COLLECTED = "OVER-COLLECTED (refund risk)"


def line_amount() -> Column:
    return round_to_cents(F.col("quantity") * F.col("unit_price"))


def sales_total() -> Column:
    """Sum `line_amount` over raw lines, avoiding a decimal multiplication per row."""
    return from_cents(F.sum(F.col("quantity") * to_cents("unit_price")))


def is_exempt_sale() -> Column:
    return F.col("exemption_applied") == 1


def is_non_exempt_sale() -> Column:
    return F.col("exemption_applied") == 0


def is_taxable() -> Column:
    return F.col("is_taxable") == 1


def is_chargeable() -> Column:
    """Check whether tax should have been charged: a taxable category with no exemption claimed."""
    return is_taxable() & is_non_exempt_sale()


def is_unsupported_exemption() -> Column:
    """Check whether a taxable category was sold as exempt with no certificate valid on that date."""
    return is_exempt_sale() & is_taxable() & ~F.col("covered")


def statutory_tax() -> Column:
    """Return the unrounded tax on the line at the full rate, regardless of its flags."""
    return F.col("line_amount") * F.col("combined_rate")


def tax_due() -> Column:
    """Return the unrounded tax, assuming any claimed exemption is valid.

    The result is null if a required rate is missing: an unknown rate is not treated as zero.
    """
    return F.when(is_exempt_sale() | (F.col("is_taxable") == 0), 0).otherwise(
        statutory_tax()
    )


def expected_tax() -> Column:
    """Return the tax due rounded to cents, as it should appear on the invoice line."""
    return round_to_cents(tax_due())


def billing_error() -> Column:
    """Return expected minus collected tax, rounded to cents; negative if overcharged."""
    return round_to_cents(expected_tax() - F.col("tax_collected"))


def finding_label(error: ColumnOrName) -> Column:
    return F.when(column(error) > 0, UNDER_COLLECTED).otherwise(OVER_COLLECTED)


def tax_at_rate(
    amount: ColumnOrName, taxable: ColumnOrName, rate: ColumnOrName
) -> Column:
    """Return the tax that billing would charge on `amount` using the given rate row."""
    return round_to_cents(
        F.when(column(taxable) == 0, 0).otherwise(column(amount) * column(rate))
    )


def undercharge() -> Column:
    """Return the unrounded tax shortfall on a chargeable line. Overcharges count as zero."""
    shortfall = F.greatest(statutory_tax() - F.col("tax_collected"), F.lit(0))
    return F.when(is_chargeable(), shortfall).otherwise(0)


def exposure() -> Column:
    """Return the unrounded tax that an audit could assess on the line."""
    return F.when(is_unsupported_exemption(), statutory_tax()).otherwise(undercharge())
