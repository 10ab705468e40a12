"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb

JSON_COLUMNS = {"before", "after", "payload_before", "payload_after", "labels"}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalised(rows, columns):
    return sorted((tuple(_norm(v, c) for v, c in zip(r, columns)) for r in rows), key=_key)


def spark_rows(df):
    return normalised([tuple(r) for r in df.collect()], df.columns)


def duck_rows(con, sql):
    rel = con.sql(sql)
    columns = [c for c in rel.columns]
    return columns, normalised(rel.fetchall(), columns)


def assert_same(df, con, sql, name: str = ""):
    columns, expected = duck_rows(con, sql)
    assert list(df.columns) == columns, f"{name}: columns {df.columns} != {columns}"
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected\n"
                             f"missing (first 5): {missing}\nextra (first 5): {extra}")
