"""Helpers to check job results: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pandas as pd

from casepulse.schemas import TABLES


def duckdb_result(sql: str, tables_dir: str, extra_tables: tuple[str, ...] = ()) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every input table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in list(TABLES) + list(extra_tables):
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, columns: list[str], digits: int = 9) -> Counter:
    """Multiset of normalised row tuples of a pandas or Spark frame."""
    if not isinstance(df, pd.DataFrame):
        rows = [tuple(r[c] for c in columns) for r in df.collect()]
    else:
        rows = [tuple(r) for r in df[columns].itertuples(index=False, name=None)]
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(actual, expected, columns: list[str], digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in ``actual`` and rows only in ``expected`` (as multisets)."""
    a, e = rows_of(actual, columns, digits), rows_of(expected, columns, digits)
    return a - e, e - a
