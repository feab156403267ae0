"""Helpers that compare query results with DuckDB and with expected rows."""

from __future__ import annotations

import math

import duckdb

INPUT_TABLES = ("sales_sheet", "area_codes", "boundary_features", "publications")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``base_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles equal within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re)
            else:
                assert x == y, (ra, re)
