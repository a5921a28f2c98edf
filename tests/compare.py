"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pandas as pd


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def rows(values, digits: int = 4) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in row) for row in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 4) -> int:
    """Assert a Spark DataFrame and a DuckDB query return the same columns and rows."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = rows(expected.fetchall(), digits)
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got_rows = rows([tuple(r) for r in spark_df.collect()], digits)
    missing = exp_rows - got_rows
    extra = got_rows - exp_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(exp_rows.values())


def assert_same_frames(left, right, digits: int = 6) -> None:
    """Assert two Spark DataFrames hold the same rows (as multisets, by column name)."""
    cols = right.columns
    assert sorted(left.columns) == sorted(cols), (left.columns, cols)
    a = rows([tuple(r) for r in left.select(*cols).collect()], digits)
    b = rows([tuple(r) for r in right.collect()], digits)
    assert a == b, f"{sum((a - b).values())} extra, {sum((b - a).values())} missing"
