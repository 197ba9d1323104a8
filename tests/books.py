"""Builder for small test ledgers. All names, numbers and amounts are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from levyline import Ledger
from levyline.schema import TABLES

PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


class LedgerBuilder:
    """Build rows for all tables. Each row method adds a row with defaults and returns its ID."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in TABLES}

    def jurisdiction(self, state="CA", threshold=100_000, **overrides) -> int:
        defaults = {
            "state_code": state,
            "state_name": state,
            "nexus_sales_threshold": threshold,
        }
        return self._add("jurisdictions", defaults | overrides)

    def customer(
        self, name="Customer {id}", kind="RETAIL", state="CA", **overrides
    ) -> int:
        name = name.replace("{id}", str(self._next_id("customers")))
        defaults = {"customer_name": name, "customer_type": kind, "state_code": state}
        return self._add("customers", defaults | overrides)

    def product(self, category="TPP", price=100, name="Widget", **overrides) -> int:
        sku = f"SKU-{self._next_id('products')}"
        defaults = {
            "sku": sku,
            "product_name": name,
            "tax_category": category,
            "unit_price": price,
        }
        return self._add("products", defaults | overrides)

    def rate(self, rate="0.05", start="2020-01-01", end=None, **overrides) -> int:
        defaults = {"jurisdiction_id": 1, "tax_category": "TPP", "is_taxable": 1}
        rate_fields = {
            "combined_rate": rate,
            "effective_from": start,
            "effective_to": end,
        }
        return self._add("tax_rates", defaults | rate_fields | overrides)

    def certificate(self, issued="2020-01-01", expires=None, **overrides) -> int:
        certificate_no = f"CERT-{self._next_id('exemption_certificates')}"
        return self._add(
            "exemption_certificates",
            _make_certificate(issued, expires, certificate_no) | overrides,
        )

    def invoice(self, day="2025-03-15", exempt=0, **overrides) -> int:
        invoice_no = f"INV-{overrides.get('transaction_id', self._next_id('invoices'))}"
        return self._add("invoices", _make_header(day, exempt, invoice_no) | overrides)

    def line(self, invoice_id: int, price=100, tax=0, **overrides) -> int:
        return self._add(
            "invoice_lines", _make_line(invoice_id, price, tax) | overrides
        )

    def sale(
        self, day="2025-03-15", price=100, tax=0, exempt=0, product_id=1, **overrides
    ) -> int:
        """Add an invoice with a single line and return the invoice ID."""
        invoice_id = self.invoice(day, exempt, **overrides)
        self.line(invoice_id, price, tax, product_id=product_id)
        return invoice_id

    def tax_return(
        self, year=2025, month=3, remitted=0, filed=None, **overrides
    ) -> int:
        period = {"jurisdiction_id": 1, "period_year": year, "period_month": month}
        return self._add(
            "tax_returns",
            period | {"tax_remitted": remitted, "filed_date": filed} | overrides,
        )

    def staged(
        self, table_name: str | None, payload: dict | str | None, at="2026-07-01T09:00"
    ) -> int:
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return self._add(
            "staged_rows",
            {"received_at": at, "target_table": table_name, "payload": text},
        )

    def event(self, line=1, at="2026-07-01T09:00", kind="UPSERT", **overrides) -> int:
        defaults = _make_header("2026-07-01", 0, "INV-1") | _make_line(1, 100, 5)
        change_fields = {"posted_at": at, "change_type": kind, "line_id": line}
        return self._add("billing_feed", defaults | change_fields | overrides)

    def change(
        self, cert_id=1, at="2026-07-01T09:00", kind="UPSERT", **overrides
    ) -> int:
        after_image = (
            {}
            if kind == "DELETE"
            else _make_certificate("2020-01-01", None, f"CERT-{cert_id}")
        )
        change_fields = {
            "changed_at": at,
            "change_type": kind,
            "certificate_id": cert_id,
        }
        return self._add("certificate_changes", after_image | change_fields | overrides)

    def notice(
        self, rate="0.06", start="2025-01-01", at="2026-07-01T09:00", **overrides
    ) -> int:
        defaults = {"jurisdiction_id": 1, "tax_category": "TPP", "is_taxable": 1}
        rate_fields = {
            "published_at": at,
            "combined_rate": rate,
            "effective_from": start,
        }
        return self._add("rate_notices", defaults | rate_fields | overrides)

    def redeliver(self, table_name: str, index: int = -1) -> None:
        self.rows[table_name].append(self.rows[table_name][index])

    def save(self) -> str:
        self.folder.mkdir(parents=True, exist_ok=True)
        for table_name, rows in self.rows.items():
            schema = to_arrow_schema(TABLES[table_name].struct)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                self.folder / f"{table_name}.parquet",
            )
        return str(self.folder)

    def ledger(self, spark) -> Ledger:
        return Ledger.open(spark, self.save())

    def _next_id(self, table_name: str) -> int:
        return len(self.rows[table_name]) + 1

    def _add(self, table_name: str, values: dict) -> int:
        table = TABLES[table_name]
        assert values.keys() <= set(table.columns)
        row = {table.primary_key: self._next_id(table_name)} | values
        for field in table.fields:
            parser = PARSERS_BY_TYPE.get(type(field.type))
            if parser and row.get(field.name) is not None:
                row[field.name] = parser(str(row[field.name]))
        self.rows[table_name].append(row)
        return row[table.primary_key]


def _make_header(day, exempt: int, invoice_no: str) -> dict:
    defaults = {"customer_id": 1, "jurisdiction_id": 1}
    return defaults | {
        "invoice_no": invoice_no,
        "txn_date": day,
        "exemption_applied": exempt,
    }


def _make_line(invoice_id: int, price, tax) -> dict:
    item = {"product_id": 1, "quantity": 1, "unit_price": price}
    return item | {"transaction_id": invoice_id, "tax_collected": tax}


def _make_certificate(issued, expires, certificate_no: str) -> dict:
    defaults = {"customer_id": 1, "jurisdiction_id": 1, "exemption_type": "RESALE"}
    return defaults | {
        "issued_date": issued,
        "expiry_date": expires,
        "certificate_no": certificate_no,
    }
