"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from levyline.cli import main
from levyline.streaming.invoices import NEXUS_STATUS
from tests.support import values

pytestmark = pytest.mark.usefixtures("spark")


def test_prints_report(books, capsys):
    books.certificate(expires="2030-01-31")
    main(["expiring_certificates", books.save(), "--as-of", "2030-01-01"])
    assert "CERT-1" in capsys.readouterr().out


def test_saves_report_as_csv(books, out):
    books.rate()
    options = ["--states", "TX", "CA", "--output-dir", out, "--format", "csv"]
    main(["taxability_matrix", books.save(), *options])
    (path,) = Path(out, "taxability_matrix.csv").glob("part-*")
    assert path.read_bytes() == b"tax_category,TX,CA\r\nTPP,,Taxable\r\n"


def test_runs_sql_against_data_dir(books, capsys):
    main(["query_store", books.save(), "--statement", "SELECT sku FROM products"])
    assert "SKU-1" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, books, out):
    books.sale(price=70)
    main(
        [
            "stream_nexus_monitor",
            books.save(),
            "--output-dir",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert values(NEXUS_STATUS.read(spark, out), "total_sales") == [70]


def test_job_requires_output_dir(books, capsys):
    with pytest.raises(SystemExit):
        main(["run_all_reports", books.save()])
    assert "--output-dir" in capsys.readouterr().err
