"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["activity_log", "song_catalog", "log_lines", "song_files", "log_json_paths"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist"):
        return normalize(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> str:
    # Floats enter the key coarsely so that rows differing only in last bits align.
    return repr(tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row))


def rows_of(records) -> list[tuple]:
    out = [tuple(normalize(x) for x in r) for r in records]
    return sorted(out, key=_sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, rows_of(res.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert same_value(a, b), (a, b)
