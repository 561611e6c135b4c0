"""Comparing DataFrames with DuckDB results over the test tables."""

from __future__ import annotations

import math
import os

import duckdb

STAR_TABLES = ["fact_sales", "dim_products", "dim_customers", "dim_dates",
               "dim_stores", "dim_suppliers"]
ALL_TABLES = STAR_TABLES + ["mock_data", "csv_lines", "events"]


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table under `root` registered as a view of its name."""
    con = duckdb.connect()
    for t in ALL_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, places: int = 6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def assert_same_bag(df, con, sql: str, places: int = 6):
    """The DataFrame and the SQL return the same rows (as a bag) and column names."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(x, places) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == names
    got = rows_of(df, places)
    assert len(got) == len(expected)
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, diffs[:3]
