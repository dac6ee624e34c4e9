"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``data_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(records, digits):
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def spark_rows(df, digits: int = 6):
    return _rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, _rows(rel.fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 6):
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df, digits)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_schema(df, ddl: str):
    """Column names and Spark types equal the DDL 'a int, b string, ...'."""
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == ddl, f"schema {got} != {ddl}"
