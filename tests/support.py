"""Comparing a job's DataFrame with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb

# Spark simple type -> DuckDB type names that hold the same values.
TYPE_MATCH = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "double": {"DOUBLE"},
    "float": {"FLOAT"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "boolean": {"BOOLEAN"},
    "timestamp": {"TIMESTAMP WITH TIME ZONE", "TIMESTAMP"},
    "array<double>": {"DOUBLE[]"},
}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        # Same instant, whatever the rendering: naive values are local time.
        return (4, v.astimezone(datetime.timezone.utc).replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    return (5, v)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _norm(a) == _norm(b)
    return a == b


def spark_rows(df):
    rows = df.collect()
    return [tuple(r) for r in rows]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    rows = [tuple(x.tolist() if hasattr(x, "tolist") else x for x in r) for r in rel.fetchall()]
    return cols, types, rows


def assert_same(df, sql: str, base: str, check_types: bool = True):
    con = duck(base)
    cols, types, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    if check_types:
        for field, dtype in zip(df.schema.fields, types):
            allowed = TYPE_MATCH.get(field.dataType.simpleString(), {field.dataType.simpleString()})
            assert dtype in allowed, (field.name, field.dataType.simpleString(), dtype)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple(_norm(v) for v in r)
    got_sorted = sorted(got, key=key)
    exp_sorted = sorted(expected, key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
