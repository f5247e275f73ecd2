"""Row-multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        if isinstance(v, decimal.Decimal) and v != v.to_integral_value():
            return ("num", f"{float(v):.9g}")
        return ("num", str(int(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v == int(v) and abs(v) < 1e15:
            return ("num", str(int(v)))
        return ("num", f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (same column names and order), else a short report."""
    cols, drows = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duck={cols}"
    a = multiset(spark_rows(spark_df))
    b = multiset(drows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows={sum(a.values())} duck rows={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duck: {only_b}")


def duck_connection(base: str):
    import duckdb
    con = duckdb.connect()
    for t in ("submission_rows", "landed_files", "job_info", "status_changes", "merchant_info",
              "mcc_codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
