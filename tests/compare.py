"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["inboxes", "inbox_files", "file_pages", "ingest_lines", "messages", "model_replies", "index_docs"]


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def rows_differ(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the two row multisets (empty list when they agree)."""
    columns = spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    problems = []
    if [c.lower() for c in want_cols] != [c.lower() for c in columns]:
        problems.append(f"columns differ: spark {columns} sql {want_cols}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(problems) >= limit:
            break
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {str(g)[:400]} != sql {str(w)[:400]}")
    return problems
