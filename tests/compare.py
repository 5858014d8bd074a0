"""Compare a Spark result with DuckDB rows as multisets of normalized values."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "order_docs", "order_doc_json", "doc_changes", "model_tables", "model_fields", "target_columns",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df: DataFrame, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        missing = [r for r in expected if r not in got][:3]
        extra = [r for r in got if r not in expected][:3]
        raise AssertionError(f"rows differ; expected but missing: {missing}; produced but unexpected: {extra}")
