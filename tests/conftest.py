"""Shared fixtures: one local Spark session and a DuckDB runner for reference SQL.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from zaisan.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_set(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="zaisan-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="zaisan-test-ckpt-"))
    yield session


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", Decimal(repr(round(v, digits))).normalize() if round(v, digits) != 0 else Decimal(0))
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, base: str, digits: int = 6):
    """The Spark frame ``df`` and the DuckDB query ``sql`` hold the same rows."""
    cols, expected = duck_rows(sql, base)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got, digits), normalized(expected, digits)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
