"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from ratehouse.operators import series
from ratehouse.session import build_session
from ratehouse.warehouse import Warehouse
from tests.made_up import generate_edge_case_tables, write_inputs
from tests.support import SESSION_SETTINGS, connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(data_root) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(autouse=True)
def short_segments(monkeypatch):
    """Lower the minimum segment size so that hot keys are split in small test tables, as they are in large ones."""
    monkeypatch.setattr(series, "MIN_SEGMENT_ROWS", 5)
