"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from sootcast.session import build_session

PROJECT_TABLES = ["stations", "sensors", "readings", "gas_sheets", "meteo_sheets",
                  "channel_rules", "runs", "epoch_log", "run_predictions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="sootcast-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def duck(data_dir: str):
    """A DuckDB connection with every project table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
