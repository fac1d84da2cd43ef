"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = (
    "feeds", "raw_files", "ena_lines", "load_rows", "generation_rows",
    "processed_files", "job_runs", "job_watermark",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def _sort_key(row):
    return tuple(("~" if isinstance(v, float) else v) for v in row), tuple(
        (round(v, 6) if isinstance(v, float) else 0) for v in row)


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in records), key=_sort_key)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    sc, sr = spark_rows(spark_df)
    dc, dr = duck_rows(con, sql)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    if len(sr) == len(dr) and all(_same(a, b) for a, b in zip(sr, dr)):
        return None
    only_s = [r for r in sr if r not in dr][:limit]
    only_d = [r for r in dr if r not in sr][:limit]
    return f"rows {len(sr)} vs {len(dr)}; only spark: {only_s}; only sql: {only_d}"
