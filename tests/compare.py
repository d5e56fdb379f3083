"""Comparing a Spark result with a DuckDB statement over the same exports."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from salesmart.sources.exports import EXPORT_NAMES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each export registered as a view of its name."""
    con = duckdb.connect()
    for name in (*EXPORT_NAMES, "line_exports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def diff(spark_df, con, sql, limit=5):
    """Empty string when equal as multisets (floats to 9 significant digits)."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    cols_a = spark_df.columns
    cols_b = duck_columns(con, sql)
    msgs = []
    if cols_a != cols_b:
        msgs.append(f"columns differ: {cols_a} vs {cols_b}")
    if a != b:
        sa, sb = set(a), set(b)
        msgs.append(f"rows {len(a)} vs {len(b)}; only spark: {sorted(sa - sb, key=_key)[:limit]}; "
                    f"only duckdb: {sorted(sb - sa, key=_key)[:limit]}")
    return "\n".join(msgs)
