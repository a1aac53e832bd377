"""Run a job and its reference SQL over the same table folder and compare
the rows as multisets (floats to 6 places)."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["books_raw", "users_raw", "ratings_raw", "catalog_responses", "isbn_fixes",
          "year_patches", "country_aliases", "lexicon", "stop_words"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    cols, want = duckdb_rows(sql, tables_dir)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    got.sort(key=_key)
    want.sort(key=_key)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            return f"first differing row: {g} vs {w}"
    return None
