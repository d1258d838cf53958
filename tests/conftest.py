"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the odd
table copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from featuretree.session import WORK_DIR_CONF, build_session

TABLES = ("people", "batting", "batting_post", "pitching", "pitching_post", "fielding",
          "fielding_of_split", "fielding_post", "nominations")


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "featuretree-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="featuretree-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set(WORK_DIR_CONF, f"{scratch}/work")
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    order = [names.index(c.lower()) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in order) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
