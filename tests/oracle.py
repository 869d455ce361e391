"""Compare a Spark result with the same query written in SQL for DuckDB.

Both sides are turned into plain Python values (lists, dicts, naive UTC
datetimes) and compared as multisets of rows, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "ms_objs", "layers", "text_units", "work_witnesses", "paracontents", "bibs", "terms",
    "deliveries", "asset_files", "image_tags", "workbook", "portal_records",
)


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row) -> str:
    return repr(row)


def spark_rows(df: DataFrame) -> list:
    return [_plain(list(r)) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [_plain(list(r)) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    got = Counter(_key(r) for r in spark_rows(df))
    want = Counter(_key(r) for r in duck_rows(data_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra\n"
        f"missing: {list(missing)[:5]}\nextra: {list(extra)[:5]}"
    )
