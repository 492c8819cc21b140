"""Row comparison of Spark results with DuckDB statements of the same results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row


def duck(root: str):
    con = duckdb.connect()
    for name in ("users_data", "cards_data", "transactions_data", "mcc_codes", "mcc_json"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, Row):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return ("s", str(v))


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def sql_rows(con, sql: str) -> list:
    return con.sql(sql).fetchall()
