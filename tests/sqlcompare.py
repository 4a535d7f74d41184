"""Run reference SQL in DuckDB over Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["mtm_messages", "mtm_valuations", "scenario_store", "employees", "consumer_offsets"]


def run_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        # Twelve significant digits: sums and means taken in a different order by another
        # engine agree to about 15 digits.
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols, rows = run_sql(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    want = Counter(tuple(_norm(x) for x in r) for r in rows)
    have = Counter(tuple(_norm(x) for x in r) for r in got)
    assert have == want, (len(have), len(want), list((have - want).items())[:3], list((want - have).items())[:3])
