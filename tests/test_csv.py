"""Test CSV extracts and exports using both the Python and Spark CSV readers."""

import csv
from pathlib import Path

import pytest

from levyline import Ledger
from levyline.plans.loads import load_csv_extracts
from levyline.plans.packages import build_package_name, state_audit_packages
from levyline.schema import STORED_TABLES
from levyline.session import settings_applied
from levyline.sources.extracts import load_tables, write_extracts
from tests.support import to_multiset, values


def parse_files(directory: str, name: str) -> list[list[list[str]]]:
    """Return the records of each CSV file in a dataset, ordered by file name."""
    parsed = []
    for path in sorted(Path(directory, f"{name}.csv").glob("[!._]*")):
        assert path.suffix == ".csv"
        with path.open(encoding="utf-8", newline="") as file:
            parsed.append(list(csv.reader(file, strict=True)))
    return parsed


def write_raw_extracts(directory: Path, **csv_by_table: str) -> str:
    """Write the given synthetic CSV extracts, and header-only files for all other tables."""
    for name, table in STORED_TABLES.items():
        text = csv_by_table.get(name, ",".join(table.columns) + "\r\n")
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_extracts_round_trip(spark, awkward_dir, tmp_path, out):
    original = Ledger.open(spark, awkward_dir)
    write_extracts(original, str(tmp_path))
    invoice_register = load_csv_extracts(spark, str(tmp_path), out)
    assert invoice_register.count() == original.invoices.count()
    expected = original.replace(
        jurisdictions=original.jurisdictions.replace("", None, "locality")
    )
    actual = Ledger.open(spark, out)
    for name in STORED_TABLES:
        assert to_multiset(actual[name]) == to_multiset(expected[name])


def test_load_handles_reordered_extra_and_defaulted_columns(spark, tmp_path):
    text = "state_name,note,jurisdiction_id,state_code\r\n,ignored,1,CA\r\n"
    tables = load_tables(spark, write_raw_extracts(tmp_path, jurisdictions=text), "csv")
    assert values(tables.jurisdictions) == [(1, "CA", "", None, 100_000, None)]


def test_load_accepts_lf_line_endings(spark, tmp_path):
    text = 'jurisdiction_id,state_code,state_name,locality\n1,CA,"Two\r\nlines",\n2,TX,Texas,\n'
    tables = load_tables(spark, write_raw_extracts(tmp_path, jurisdictions=text), "csv")
    assert values(tables.jurisdictions, "state_name") == ["Two\r\nlines", "Texas"]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_large_file_is_read_in_multiple_splits(spark, tmp_path, line_end):
    def build_csv(name: str, template: str) -> str:
        return line_end.join(
            [
                ",".join(STORED_TABLES[name].columns),
                *map(template.format, range(3000)),
                "",
            ]
        )

    lines_csv = build_csv("invoice_lines", "{},1,1,2,9.50,0.48")
    invoices_csv = build_csv("invoices", '{0},"A,""{0}",1,1,2025-03-15,0')
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "5001"}):
        tables = load_tables(
            spark,
            write_raw_extracts(
                tmp_path, invoice_lines=lines_csv, invoices=invoices_csv
            ),
            "csv",
        )
        for df in (tables.invoice_lines, tables.invoices):
            assert df.selectExpr("input_file_block_start()").distinct().count() > 10
        assert sorted(values(tables.invoice_lines)) == [
            (n, 1, 1, 2, 9.5, 0.48) for n in range(3000)
        ]
        assert set(values(tables.invoices, "invoice_no")) == {
            f'A,"{n}' for n in range(3000)
        }


def test_audit_packages_partition_records_by_state(spark, books, awkward_dir, out):
    lowercase_ca_id = books.jurisdiction("ca")
    tx_customer_id = books.customer('Two\nlines, "quoted"', state="TX")
    for _ in range(9):
        books.sale(price=10, tax=1)
    books.sale(
        tax=3,
        jurisdiction_id=lowercase_ca_id,
        customer_id=tx_customer_id,
        product_id=99,
    )
    books.sale(jurisdiction_id=99)
    state_audit_packages(spark, awkward_dir, out)
    state_audit_packages(spark, books.save(), out, rows_per_file=3)

    packages_dir = Path(out, "packages")
    assert {path.name for path in packages_dir.glob("*/")} == {
        build_package_name("CA"),
        build_package_name("ca"),
    }
    assert build_package_name("ca").upper() != build_package_name("CA").upper()
    for package in packages_dir.glob("*/"):
        for name, table in STORED_TABLES.items():
            assert {tuple(records[0]) for records in parse_files(package, name)} == {
                tuple(table.columns)
            }
    files = parse_files(packages_dir / "state-CA", "invoices")
    assert len(files) > 1 and sum(len(records) - 1 for records in files) == 9

    lowercase_package = packages_dir / build_package_name("ca")
    assert values(load_tables(spark, str(lowercase_package), "csv").customers) == [
        (tx_customer_id, 'Two\nlines, "quoted"', "RETAIL", "TX")
    ]
    manifest = (lowercase_package / "manifest.csv").read_text().splitlines()
    assert {"ca,invoice_lines,1,10,10,3.00", "ca,products,0,,,0.00"} < set(manifest)


def test_load_fails_on_missing_required_column(spark, tmp_path):
    data_dir = write_raw_extracts(
        tmp_path, jurisdictions="jurisdiction_id,state_code\r\n1,CA\r\n"
    )
    with pytest.raises(ValueError, match="state_name"):
        load_tables(spark, data_dir, "csv")


@pytest.mark.parametrize(
    "record",
    [
        "1,1,2025,3,12 USD,",
        "1,1,2025,3.5,12,",
        '1,1,2025,3,"12,50",',
        "1,1,2025,3,12.505,",
        "1,1,2025,3,12,2025-02-30",
        "1,1,2025,3,12,2025-02-03 or so",
        "1,1,2025",
    ],
)
def test_load_fails_on_malformed_record(spark, tmp_path, out, record):
    text = ",".join(STORED_TABLES["tax_returns"].columns) + f"\r\n{record}\r\n"
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv_extracts(spark, write_raw_extracts(tmp_path, tax_returns=text), out)
    with pytest.raises(RuntimeError, match="partly written"):
        Ledger.open(spark, out)
