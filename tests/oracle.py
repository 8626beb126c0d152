"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, check_columns: bool = True) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    if check_columns:
        assert scols == dcols, (scols, dcols)
    left = sorted((tuple(_norm(v) for v in r) for r in srows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    if left != right:
        only_s = [r for r in left if r not in right][:10]
        only_d = [r for r in right if r not in left][:10]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )
