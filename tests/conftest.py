import os
import tempfile
import time

import pytest

from roastline.session import build_session

# Collected timestamps are shown in the process time zone; the shop's data is UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roastline-test-")
    session = build_session(
        "roastline-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_over(folder):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


@pytest.fixture(scope="session")
def odd_dir():
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)
