"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

from shelfplan.schemas import TABLES
from shelfplan.sources.tables import table_path


def duck_connection(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "is_integer") and not isinstance(value, (int, float)):
        return int(value)
    return value


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(got, want, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal as multisets, floats compared with a tolerance."""
    if len(got) != len(want):
        return False
    a = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in want), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif u != v:
                return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"{sum((got - want).values())} unexpected, e.g. {extra}; {sum((want - got).values())} missing, e.g. {missing}"
