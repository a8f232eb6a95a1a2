"""Order-insensitive comparison of a query's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    """Runs ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-9):
    actual = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)


def check_against_sql(spark, data_dir, runner, sql, rel=1e-9, abs_tol=1e-9):
    df = runner(spark, data_dir)
    expected, names = duck(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    assert_rows_match([tuple(r) for r in df.collect()], expected, rel, abs_tol)
    return df
