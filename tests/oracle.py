"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RETAIL_TABLES = ("warehouse_locations", "warehouse", "suppliers", "products", "product_suppliers",
                 "inventory", "product_sales", "catalog_responses", "managers", "manager_signups",
                 "alert_requests", "supplier_offers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RETAIL_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A comparable, hashable form of a cell value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.quantize(decimal.Decimal("0.000001"))))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("d", str(decimal.Decimal(value).quantize(decimal.Decimal("0.000001"))))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = sorted((tuple(canon(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    return cols, rows


def assert_matches_sql(df, source_dir: str, sql: str) -> int:
    """Same column names and the same multiset of rows. Returns the row count."""
    cols, expected = rows_of_sql(source_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = rows_of_spark(df)
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}")
    return len(actual)
