"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
connection with the CRM tables registered as views under their names."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from fleetcrm.session import build_session

CRM_TABLES = [
    "branches", "staff", "leadgen_campaigns", "customer_accounts", "service_addresses", "customer_contacts",
    "quote_line_items", "unqualified_leads", "lead_addresses", "lead_contacts", "place_pages", "api_usage_log",
    "invoices", "payment_log", "field_operations", "account_activity",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="fleetcrm-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="fleetcrm-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in CRM_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
