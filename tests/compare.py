"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import tempfile
from collections import Counter
from functools import cache
from datetime import date, datetime
from decimal import Decimal

import duckdb

from forecourt import jobs
from forecourt.sources.schemas import RAW_TABLES

# Models without reference SQL, tested with rows written by hand; the SQL of others reads them.
GIVEN_MODELS = ("stg_vehicles", "dim_vehicles")


@cache
def _given_models(spark, root: str) -> str:
    folder = tempfile.mkdtemp(prefix="forecourt-given-")
    for name in GIVEN_MODELS:
        getattr(jobs, name)(spark, root).write.parquet(f"{folder}/{name}.parquet")
    return folder


def duckdb_rows(sql: str, root: str, spark=None) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a query over the raw tables, and over the given models as Spark builds them."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    if any(name in sql for name in GIVEN_MODELS):
        for name in GIVEN_MODELS:
            con.execute(f"create view {name} as select * from read_parquet('{_given_models(spark, root)}/{name}.parquet/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
