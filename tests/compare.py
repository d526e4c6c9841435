"""Compare a Spark report with its reference SQL run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from revpulse.operators.sql import reference_sql
from revpulse.sources.schemas import RAW_TABLES


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(location: str, name: str, as_of) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    rel = con.sql(reference_sql(name, as_of))
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_result, duck_result, limit: int = 5) -> list[str]:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:limit]
        only_d = [r for r in b if r not in sa][:limit]
        problems.append(f"rows differ: spark={len(a)} duckdb={len(b)} only_spark={only_s} only_duckdb={only_d}")
    return problems
