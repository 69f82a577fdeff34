"""Shared fixtures: one local Spark session and DuckDB views over the same input tables."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

from cohortscope.schemas import INPUT_TABLES
from cohortscope.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd input folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def copy_of(name: str, target: str, without: tuple[str, ...] = ()) -> str:
    """A writable copy of an input folder at ``target``, whatever the folder's own permissions."""
    os.makedirs(target)
    for table in os.listdir(data_dir(name)):
        if table.removesuffix(".parquet") not in without:
            shutil.copyfile(os.path.join(data_dir(name), table), os.path.join(target, table))
    return target


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="cohortscope-tests-")
    session = build_session(
        master="local[4]", app_name="cohortscope-tests", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": f"{work}/checkpoints",
              "spark.sql.warehouse.dir": f"{work}/warehouse",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9) -> None:
    """Compare two multisets of rows; doubles match to a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
