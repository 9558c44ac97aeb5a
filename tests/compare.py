"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row

from clickweave.sources import table_path

PROJECT_TABLES = (
    "event_messages",
    "web_messages",
    "click_log",
    "store_cells",
    "event_files",
    "sheet_rows",
    "guid_customers",
    "guid_customer_updates",
    "customer_accounts",
    "fraud_incidents",
    "erasure_requests",
    "threat_feed",
    "ip_ranges",
)


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((normalise(k), normalise(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base_dir, t)}')")
    return con


def rows_of_duck(con, sql: str):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(normalise(x) for x in r) for r in res.fetchall()]


def rows_of_spark(df: DataFrame):
    return df.columns, [tuple(normalise(x) for x in r) for r in df.collect()]


def _coarse(v):
    """A sort key that ignores float noise below six significant digits."""
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return (type(v).__name__, v)


def _row_key(row) -> str:
    return repr(_coarse(row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, con, sql: str, label: str = "") -> int:
    """Rows of both results are equal as multisets; floats agree to nine digits."""
    s_names, s_rows = rows_of_spark(df)
    d_names, d_rows = rows_of_duck(con, sql)
    assert s_names == d_names, f"{label}: columns differ {s_names} vs {d_names}"
    s_sorted = sorted(s_rows, key=_row_key)
    d_sorted = sorted(d_rows, key=_row_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not _close(a, b)]
    if len(s_rows) != len(d_rows) or bad:
        raise AssertionError(
            f"{label}: {len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"{len(bad)} differ, first: {bad[:3]}"
        )
    return len(s_rows)
