import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from tillroll.session import build_session

TABLES = ["products", "customers", "sales_reps", "targets", "rep_quotas", "product_intake",
          "sale_history", "sale_feed"]


def data_dir(scale: str) -> str:
    """Folder of one data set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillroll-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tillroll-test-", dir="/tmp")


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
