"""Compare a Spark result with DuckDB running a query's SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "encore" / "plans" / "sql"
TABLES = ["listen_events", "song_catalog", "log_files", "song_files"]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(name: str, source_dir: str) -> list[tuple]:
    return duckdb_sql_rows(sql_text(name), source_dir)


def duckdb_sql_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    """Sort key that ignores the last digits of floats."""
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_coarse(x) for x in r))


def assert_same(spark_rows, duck_rows, name: str) -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:5]
    raise AssertionError(
        f"{name}: {len(a)} Spark rows vs {len(b)} DuckDB rows\nfirst differences: {diffs}"
    )
