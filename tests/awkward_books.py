"""Random ledger data drawn from small value pools, so that ties and boundary cases are common.

All data, including the malformed text, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path
from random import Random

from levyline.schema import INBOUND_TABLES, STORED_TABLES
from tests.books import LedgerBuilder

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "Comma, Inc.",
    "comma inc",
    'The "Annex"',
    '""',
    "back\\slash\\",
    "tab\there",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "#hash",
    "Café",
    "Café",
    "CAFÉ",
    "\U0001f9fe 商会",
    "long " * 2000,
]

ANCHOR_DAYS = [
    "2024-02-29",
    "2024-12-31",
    "2025-06-21",
    "2025-07-01",
    "2026-06-21",
    "2026-12-18",
]
DAYS = [
    date.fromisoformat(day) + timedelta(offset)
    for day in ANCHOR_DAYS
    for offset in (-1, 0, 1)
]
END_DATES = [None, None, None, date.max, *DAYS]
TIMESTAMPS = [
    "2026-03-08T02:30",
    "2026-07-01T09:00",
    "2026-07-01T09:59:59.999999",
    "2026-07-01T10:00",
]
STATES = ["CA", "CA", "CA", "NY", "NY", "TX", "ca", "ALL", "WY"]
CATEGORIES = ["TPP", "TPP", "SAAS", "GROCERY", "TPP ", "ALL"]
RATES = ["0", "0.05", "0.05", "0.0625", "0.088875"]
PRICES = ["0", "0.01", "0.10", "2.48", "2.50", "100", "500", "5000", "99999999.99"]
FLAGS = [0, 0, 0, 1, 1, 1, 2, -1]
CUSTOMER_TYPES = ["RETAIL", "RESELLER", "NONPROFIT", "GOVERNMENT", "Reseller"]
EXEMPTION_TYPES = ["RESALE", "NONPROFIT", "GOVERNMENT", "resale"]
INVOICE_NUMBER_FORMATS = [
    "A-{}",
    "A-{}",
    "A-00{}",
    "WEB-{}",
    "web-{}",
    "A-{}\n",
    "A-{}x",
    "B-9{:017}",
]

# The last ID in each pool is a dangling foreign key that matches no row.
JURISDICTION_IDS = [1, 1, 1, 2, 3, 4, 4, 5, 6, 7, 8, 99]
CUSTOMER_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 10, 11, 12, 14, 18, 20, 21, 99]
PRODUCT_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99]


def build_edge_case_ledger(folder: Path, seed: int = 7) -> LedgerBuilder:
    builder, rng = LedgerBuilder(folder), Random(seed)
    _add_dimensions(builder, rng)
    _add_sales(builder, rng)
    _add_staged_rows(builder, rng)
    _add_change_logs(builder, rng)
    for name, table in INBOUND_TABLES.items():
        for row in rng.sample(builder.rows[name], len(builder.rows[name]) // 8):
            row[rng.choice(table.columns[2:])] = None
        for _ in range(20):
            builder.redeliver(name, rng.randrange(len(builder.rows[name])))
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder


def _pick_random_holder(rng: Random) -> dict:
    return {
        "customer_id": rng.choice(CUSTOMER_IDS),
        "jurisdiction_id": rng.choice(JURISDICTION_IDS),
    }


def _add_dimensions(builder: LedgerBuilder, rng: Random) -> None:
    choice = rng.choice
    for state in STATES:
        builder.jurisdiction(
            state,
            choice([0, 500, 20_000, 300_000_000, 10**15]),
            locality=choice([None, None, "", "Old, Town"]),
            nexus_txn_threshold=choice([None, 0, 5, 20]),
        )
    for name in EDGE_CASE_STRINGS * 2:
        builder.customer(name, choice(CUSTOMER_TYPES), choice(STATES))
    for category in CATEGORIES * 2:
        builder.product(category, choice(PRICES), choice(EDGE_CASE_STRINGS))
    for jurisdiction_id, category in product(
        sorted(set(JURISDICTION_IDS)), sorted(set(CATEGORIES))
    ):
        for start in rng.sample(
            [date(2020, 1, 1), *DAYS[:12]], choice([0, 2, 3, 4, 5])
        ):
            rate_key = {"jurisdiction_id": jurisdiction_id, "tax_category": category}
            builder.rate(
                choice(RATES),
                start,
                choice(END_DATES),
                is_taxable=choice([1, 1, *FLAGS[2:]]),
                **rate_key,
            )
    certificate_formats = ["EX-{}", "ex {}", "E.X,{}"]
    for fmt, number in rng.sample(list(product(certificate_formats, range(900))), 120):
        overrides = {
            "exemption_type": choice(EXEMPTION_TYPES),
            **_pick_random_holder(rng),
        }
        builder.certificate(
            choice(DAYS),
            choice(END_DATES),
            certificate_no=fmt.format(number),
            **overrides,
        )
    periods = {(day.year, day.month) for day in DAYS}
    periods |= {(0, 1), (9998, 12), (9999, 12), (2**31 - 1, 5)}
    for jurisdiction_id, (year, month) in product(
        sorted(set(JURISDICTION_IDS)), sorted(periods)
    ):
        if rng.random() < 0.7:
            filed_date = choice([None, "2025-07-20", "2025-07-21", "2026-01-20"])
            tax_remitted = choice(["0", "0.01", "-0.01", "-250", "1.10", "5000"])
            builder.tax_return(
                year, month, tax_remitted, filed_date, jurisdiction_id=jurisdiction_id
            )


def _add_sales(builder: LedgerBuilder, rng: Random) -> None:
    choice = rng.choice
    invoice_numbers = sorted(
        {fmt.format(number) for fmt in INVOICE_NUMBER_FORMATS for number in range(90)}
    )
    header, items = {}, []
    for invoice_id, invoice_no in enumerate(rng.sample(invoice_numbers, 500), start=-3):
        if not header or rng.random() < 0.8:
            header = {"day": choice(DAYS), **_pick_random_holder(rng)}
            n_lines = choice([0, 1, 1, 2, 3, 6])
            items = [
                (choice(PRODUCT_IDS), choice([1, 1, 2, 7]), choice(PRICES))
                for _ in range(n_lines)
            ]
        else:
            items = choice([items, items[::-1], items + items[:1]])
        builder.invoice(
            exempt=choice(FLAGS),
            transaction_id=invoice_id,
            invoice_no=invoice_no,
            **header,
        )
        for product_id, quantity, price in items:
            unrounded_tax = quantity * Decimal(price) * Decimal(choice(RATES))
            tax_collected = unrounded_tax.quantize(Decimal("0.01"), ROUND_HALF_UP)
            builder.line(
                invoice_id,
                price,
                tax_collected,
                product_id=product_id,
                quantity=quantity,
            )
    for missing_invoice_id in (900, 900, 901):
        builder.line(missing_invoice_id, choice(PRICES), "1.25")


def _add_staged_rows(builder: LedgerBuilder, rng: Random) -> None:
    """Stage copies of stored rows with new keys, corrupting roughly half of them."""
    choice = rng.choice
    invalid_values = [
        None,
        None,
        -1,
        0,
        13,
        1.5,
        2**31,
        10**20,
        "n/a",
        "2026-02-30",
        "",
        [],
        True,
    ]
    for _ in range(600):
        table = choice(list(STORED_TABLES.values()))
        record = {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in choice(builder.rows[table.name]).items()
        }
        for name in (table.primary_key, *table.foreign_keys):
            if rng.random() < (0.85 if name == table.primary_key else 0.4):
                record[name] = rng.randrange(5000, 5030)
        for name in table.second_key:
            if isinstance(record[name], str) and rng.random() < 0.8:
                record[name] = f"NEW|{rng.randrange(60)}"
        corruption_draw = rng.random()
        if corruption_draw < 0.25:
            del record[choice([table.primary_key, *record])]
        elif corruption_draw < 0.5:
            record[choice([*record, "memo", table.primary_key.upper()])] = choice(
                invalid_values
            )
        elif corruption_draw < 0.6:
            bounded_columns = [
                field.name for field in table.fields if field.minimum is not None
            ]
            record[choice(bounded_columns or ["memo"])] = choice([-1, 0, 13])
        text = json.dumps(record, default=str, indent=choice([None, 1]))
        payload = choice(
            [text] * 30 + [text[:-1], text + "}", text + text, f"[{text}]", "null", ""]
        )
        builder.staged(
            choice([table.name] * 30 + [table.name.title()]),
            payload,
            choice(TIMESTAMPS),
        )


def _add_change_logs(builder: LedgerBuilder, rng: Random) -> None:
    choice = rng.choice
    for _ in range(300):
        builder.event(
            choice([rng.randrange(1, 60), rng.randrange(5000, 5030)]),
            choice(TIMESTAMPS),
            choice(["UPSERT"] * 6 + ["VOID", "VOID", "upsert"]),
            transaction_id=choice([rng.randrange(40), 900, 2000, 2001]),
            txn_date=choice(DAYS),
            exemption_applied=choice(FLAGS),
            product_id=choice(PRODUCT_IDS),
            quantity=choice([1] * 10 + [3, 0]),
            unit_price=choice([*PRICES, "-1"]),
            tax_collected=choice(["0", "0.12", "0.13", "5", "25"] * 3 + ["-0.01"]),
            **_pick_random_holder(rng),
        )
    for _ in range(200):
        cert_id = choice([rng.randrange(1, 25), rng.randrange(500, 505)])
        base_row = builder.rows["exemption_certificates"][cert_id % 100 - 1]
        change_type = choice(["UPSERT"] * 5 + ["DELETE", "DELETE", "delete"])
        updates = choice(
            [{}, {}, {"expiry_date": choice(END_DATES)}, _pick_random_holder(rng)]
        )
        after_image = (
            {}
            if change_type == "DELETE"
            else base_row | updates | {"certificate_id": cert_id}
        )
        builder.change(cert_id, choice(TIMESTAMPS), change_type, **after_image)
    for _ in range(120):
        builder.notice(
            choice([*RATES, "-0.01"]),
            choice(DAYS),
            choice(TIMESTAMPS),
            jurisdiction_id=choice(JURISDICTION_IDS),
            tax_category=choice([*CATEGORIES, "Ａ", "\U0001f9fe"]),
            is_taxable=choice(FLAGS),
        )
