"""Tax table schemas: columns, types, defaults and constraints.

Loaders, integrity checks and merges are all driven by these definitions, so new columns and
constraints only need to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 6)


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` names the referenced table."""

    name: str
    type: DataType
    optional: bool = False
    default: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key; `second_key` is also unique.

    Large tables are written sorted by `sort_key`. It ends with the primary key so that rows
    for a skewed date or invoice can be split across multiple files.
    """

    name: str
    fields: tuple[Field, ...]
    second_key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> list[list[str]]:
        return [list(key) for key in ((self.primary_key,), self.second_key) if key]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, excluding the primary key, which can be assigned on load."""
        return [field.name for field in self.fields[1:] if not field.optional]

    @property
    def foreign_keys(self) -> dict[str, Table]:
        return {
            field.name: STORED_TABLES[field.parent]
            for field in self.fields
            if field.parent
        }

    @property
    def struct(self) -> StructType:
        """The read schema. All fields are nullable because Spark does not enforce NOT NULL."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in self.fields
        )


JURISDICTIONS = Table(
    "jurisdictions",
    (
        Field("jurisdiction_id", ID),
        Field("state_code", TEXT),
        Field("state_name", TEXT),
        Field("locality", TEXT, optional=True),
        Field("nexus_sales_threshold", MONEY, default=100_000, minimum=0),
        Field("nexus_txn_threshold", INT, optional=True),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("sku", TEXT),
        Field("product_name", TEXT),
        Field("tax_category", TEXT),
        Field("unit_price", PRICE, minimum=0),
    ),
    second_key=("sku",),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("customer_name", TEXT),
        Field("customer_type", TEXT),
        Field("state_code", TEXT),
    ),
)

TAX_RATES = Table(
    "tax_rates",
    (
        Field("rate_id", ID),
        Field("jurisdiction_id", ID, parent="jurisdictions"),
        Field("tax_category", TEXT),
        Field("is_taxable", INT, default=1),
        Field("combined_rate", RATE, minimum=0),
        Field("effective_from", DATE),
        Field("effective_to", DATE, optional=True),
    ),
    second_key=("jurisdiction_id", "tax_category", "effective_from"),
)

EXEMPTION_CERTIFICATES = Table(
    "exemption_certificates",
    (
        Field("certificate_id", ID),
        Field("customer_id", ID, parent="customers"),
        Field("jurisdiction_id", ID, parent="jurisdictions"),
        Field("exemption_type", TEXT),
        Field("issued_date", DATE),
        Field("expiry_date", DATE, optional=True),
        Field("certificate_no", TEXT),
    ),
    second_key=("certificate_no",),
)

INVOICES = Table(
    "invoices",
    (
        Field("transaction_id", ID),
        Field("invoice_no", TEXT),
        Field("customer_id", ID, parent="customers"),
        Field("jurisdiction_id", ID, parent="jurisdictions"),
        Field("txn_date", DATE),
        Field("exemption_applied", INT, default=0),
    ),
    second_key=("invoice_no",),
    sort_key=("txn_date", "transaction_id"),
)

INVOICE_LINES = Table(
    "invoice_lines",
    (
        Field("line_id", ID),
        Field("transaction_id", ID, parent="invoices"),
        Field("product_id", ID, parent="products"),
        Field("quantity", INT, minimum=1),
        Field("unit_price", PRICE, minimum=0),
        Field("tax_collected", MONEY, default=0, minimum=0),
    ),
    sort_key=("transaction_id", "line_id"),
)

TAX_RETURNS = Table(
    "tax_returns",
    (
        Field("return_id", ID),
        Field("jurisdiction_id", ID, parent="jurisdictions"),
        Field("period_year", INT),
        Field("period_month", INT, minimum=1, maximum=12),
        Field("tax_remitted", MONEY, default=0),
        Field("filed_date", DATE, optional=True),
    ),
    second_key=("jurisdiction_id", "period_year", "period_month"),
)

STAGED_ROWS = Table(
    "staged_rows",
    (
        Field("record_id", ID),
        Field("received_at", TIMESTAMP_NTZ),
        Field("target_table", TEXT),
        Field("payload", TEXT),
    ),
)

BILLING_FEED = Table(
    "billing_feed",
    (
        Field("event_id", ID),
        Field("posted_at", TIMESTAMP_NTZ),
        Field("change_type", TEXT),
        Field("line_id", ID),
        Field("transaction_id", ID),
        Field("invoice_no", TEXT),
        Field("customer_id", ID),
        Field("jurisdiction_id", ID),
        Field("txn_date", DATE),
        Field("exemption_applied", INT),
        Field("product_id", ID),
        Field("quantity", INT, minimum=1),
        Field("unit_price", PRICE, minimum=0),
        Field("tax_collected", MONEY, minimum=0),
    ),
)

CERTIFICATE_CHANGES = Table(
    "certificate_changes",
    (
        Field("change_id", ID),
        Field("changed_at", TIMESTAMP_NTZ),
        Field("change_type", TEXT),
        Field("certificate_id", ID),
        Field("customer_id", ID),
        Field("jurisdiction_id", ID),
        Field("exemption_type", TEXT),
        Field("issued_date", DATE),
        Field("expiry_date", DATE, optional=True),
        Field("certificate_no", TEXT),
    ),
)

RATE_NOTICES = Table(
    "rate_notices",
    (
        Field("notice_id", ID),
        Field("published_at", TIMESTAMP_NTZ),
        Field("jurisdiction_id", ID),
        Field("tax_category", TEXT),
        Field("is_taxable", INT),
        Field("combined_rate", RATE, minimum=0),
        Field("effective_from", DATE),
    ),
)

# Tax database tables in dependency order (parents before children).
STORED_TABLES = {
    table.name: table
    for table in (
        JURISDICTIONS,
        PRODUCTS,
        CUSTOMERS,
        TAX_RATES,
        EXEMPTION_CERTIFICATES,
        INVOICES,
        INVOICE_LINES,
        TAX_RETURNS,
    )
}

# Pending changes. Records are unvalidated, arrive late and may be duplicated.
INBOUND_TABLES = {
    table.name: table
    for table in (STAGED_ROWS, BILLING_FEED, CERTIFICATE_CHANGES, RATE_NOTICES)
}

TABLES = STORED_TABLES | INBOUND_TABLES
