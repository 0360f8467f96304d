"""Run expected SQL in DuckDB over the landed tables and compare row sets with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "fareline", "plans")

TABLES = [
    "ride_topic",
    "weather_topic",
    "enriched_topic",
    "weather_responses",
    "ride_lifecycle",
    "fare_training",
    "poll_locations",
]


def expected_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql")) as f:
        return f.read()


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "toArray"):
        return ("l", tuple(_norm(float(x)) for x in v.toArray()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple(repr(x) if x[0] != "f" else repr(("f", round(x[1], 6) if not math.isnan(x[1]) else "nan")) for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] in ("f", "i"):
        x, y = a[1], float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "i" and b[0] == "f":
        return _close(b, a, rel)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 0.0) -> None:
    """Assert that ``spark_df`` and the SQL give the same multiset of rows, columns taken
    by name in the Spark order; doubles equal, or within ``rel`` when given."""
    cols, expected = run_sql(tables_dir, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in expected), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
