"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("aid_transactions", "name_aliases", "country_years", "map_shapes", "view_requests")


def normalize(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.001"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def rows_of_duckdb(sql: str, tables_dir: str, columns) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(tables_dir) / (t + '.parquet')}')")
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return Counter(tuple(normalize(r[i]) for i in picked) for r in rel.fetchall())


def diff(a: Counter, b: Counter, shown: int = 5) -> str:
    only_a = list((a - b).elements())[:shown]
    only_b = list((b - a).elements())[:shown]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
