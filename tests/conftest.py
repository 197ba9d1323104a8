"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from levyline import build_session
from tests.awkward_books import build_edge_case_ledger
from tests.books import LedgerBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function mapping a scale factor, such as "sf0.01", to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_edge_case_ledger(tmp_path_factory.mktemp("awkward")).save()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return LedgerBuilder(tmp_path_factory.mktemp("empty")).save()


@pytest.fixture
def books(tmp_path) -> LedgerBuilder:
    """Return a builder seeded with just one jurisdiction, customer and product, each with ID 1."""
    builder = LedgerBuilder(tmp_path / "books")
    builder.jurisdiction()
    builder.customer()
    builder.product()
    return builder


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")
