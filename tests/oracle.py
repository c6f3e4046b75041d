"""Compare a Spark result with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["card_txns", "txn_messages", "merchant_registry", "card_accounts", "card_blocklist",
          "country_risk", "alert_feed", "runtime_samples"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def bag(rows: list[tuple], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, repr(v)) for v in (_norm(x, 3) for x in row))


def _near(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_near(x, y) for x, y in zip(a, b))
    return a == b


def _close(left: list[tuple], right: list[tuple]) -> bool:
    """Equal up to float rounding: rows paired in a sort order that ignores float noise."""
    if len(left) != len(right):
        return False
    ls = sorted((tuple(_norm(v, 15) for v in r) for r in left), key=_key)
    rs = sorted((tuple(_norm(v, 15) for v in r) for r in right), key=_key)
    return all(_near(a, b) for a, b in zip(ls, rs))


def assert_same(df: DataFrame, root: str, sql: str, digits: int = 6) -> int:
    """Assert equal columns and equal bags of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    sb, db = bag(s_rows, digits), bag(d_rows, digits)
    if sb != db and _close(s_rows, d_rows):
        return len(s_rows)
    if sb != db:
        extra = list((sb - db).items())[:5]
        missing = list((db - sb).items())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
                             f"only in spark: {extra}\nonly in sql: {missing}")
    return len(s_rows)
