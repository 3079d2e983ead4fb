"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return ("text", value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, json_text)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, json_text) for v in value)
    return value


def rows_of(df, columns: list[str], json_cols: tuple[str, ...] = ()) -> list[tuple]:
    out = []
    for row in df.select(*columns).collect():
        out.append(tuple(_norm(row[c], c in json_cols) for c in columns))
    return out


def assert_same(df, root: str, sql: str, json_cols: tuple[str, ...] = ()) -> int:
    cols, expected = duck(root, sql)
    got = rows_of(df, cols, json_cols)
    exp = [tuple(_norm(v, c in json_cols) for c, v in zip(cols, row)) for row in expected]
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    got.sort(key=key)
    exp.sort(key=key)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\nmissing: {missing}\nextra: {extra}")
    return len(got)
