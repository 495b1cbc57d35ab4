"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from panelkit.session import create_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelkit-tests-")
    session = create_session(
        master="local[4]",
        app_name="panelkit-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest stored scale."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)


def duckdb_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB with each stored table registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_multiset(a: list[tuple], b: list[tuple], digits: int | None = None) -> bool:
    def norm(row):
        out = []
        for v in row:
            if digits is not None and isinstance(v, float):
                v = round(v, digits)
            out.append(v)
        return tuple(out)

    def key(row):
        return tuple((x is None, str(x)) for x in row)

    return sorted(map(norm, a), key=key) == sorted(map(norm, b), key=key)
