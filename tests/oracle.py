"""Run a reference SQL query in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["persons", "dwellings", "survey_lines"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "item"):
        return v.item()
    return v


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6) -> None:
    names, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    e, g = normalised(expected, digits), normalised(got, digits)
    if e != g:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"rows differ: expected {sum(e.values())}, got {sum(g.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
