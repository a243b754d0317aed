"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

from jobledger.sources.ledger import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file under ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(base, name)}')")
    return con


# Columns compared as present or absent rather than by value (none by default).
FLAG_COLUMNS: tuple[str, ...] = ()


def norm(value, json_cols=(), key=None):
    if key in FLAG_COLUMNS:
        return value is not None
    if value is None:
        return None
    if key in json_cols and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return ("badjson", value)
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == int(value) and abs(value) < 2**53:
            return int(value)
        return round(value, 9)
    return value


def rows_of(records, columns, json_cols=()):
    out = []
    for rec in records:
        out.append(tuple(norm(rec[i], json_cols, c) for i, c in enumerate(columns)))
    return sorted(out, key=repr)


def compare(spark_df, con, sql, json_cols=(), float_cols=()):
    """Assert that the Spark result and the SQL give the same multiset of rows."""
    columns = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], columns, json_cols)
    rel = con.sql(sql)
    names = rel.columns
    assert sorted(names) == sorted(columns), (names, columns)
    want_raw = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()
    want = rows_of(want_raw, columns, json_cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly Spark: {only_got}\nonly SQL: {only_want}")
    return len(got)


__all__ = ["duck", "compare", "SCHEMAS"]
