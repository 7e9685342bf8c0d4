"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("play_log", "song_catalog", "landing_lines", "fund_filings", "fund_listing")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "n":
        return ("n", float(f"{v[1]:.5g}"))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_coarse(v))) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_bag(got, exp) -> bool:
    """Equal as bags, with doubles compared to a relative 1e-9."""
    if len(got) != len(exp):
        return False
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in exp), key=_sort_key)
    return all(len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e))


def bag(rows) -> Counter:
    return Counter(tuple(_coarse(_norm(v)) for v in r) for r in rows)


def assert_same_bag(spark_df, sql: str, data_dir: str, drop: tuple[str, ...] = ()) -> int:
    cols, expected = duckdb_rows(sql, data_dir)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    assert [c for c in spark_df.columns if c not in drop] == [cols[i] for i in keep], (spark_df.columns, cols)
    got = [tuple(r[c] for c in spark_df.columns if c not in drop) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    if not same_bag(got, exp):
        gb, eb = bag(got), bag(exp)
        missing = list((eb - gb).elements())[:5]
        extra = list((gb - eb).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(exp)}; missing {missing}; extra {extra}")
    return len(got)
