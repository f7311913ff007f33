"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(cols, raw, json_cols=()) -> list[tuple]:
    out = []
    for rec in raw:
        row = []
        for name, v in zip(cols, rec):
            if name in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def spark_rows(df, json_cols=()):
    rows = [tuple(r.asDict(recursive=True)[c] for c in df.columns) for r in df.collect()]
    return list(df.columns), _rows(df.columns, rows, json_cols)


def duck_rows(con, sql: str, json_cols=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _rows(cols, cur.fetchall(), json_cols)


def assert_same(df, con, sql: str, json_cols=()):
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(con, sql, json_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        ss, ds = set(s_rows), set(d_rows)
        diff_s = [r for r in s_rows if r not in ds][:5]
        diff_d = [r for r in d_rows if r not in ss][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; spark only: {diff_s}; duckdb only: {diff_d}"
        )
