"""Compare query results as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("ekp_postings", "eks_postings", "filial_map", "purpose_rules", "ekp_arrivals", "eks_arrivals")


def _norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    return df.columns, bag(tuple(r) for r in df.collect())


def duckdb_bag(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, bag(cur.fetchall())


def diff(left: Counter, right: Counter, show: int = 3) -> str:
    only_l = left - right
    only_r = right - left
    return (
        f"{sum(left.values())} vs {sum(right.values())} rows; "
        f"only left {sum(only_l.values())}: {list(only_l)[:show]}; only right {sum(only_r.values())}: {list(only_r)[:show]}"
    )
