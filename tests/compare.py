"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["regular_games", "tourney_games", "seeds", "matchups", "teams", "ratings", "seasons"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within ``rel_tol`` (and 1e-9 absolute)."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel_tol, abs_tol=1e-9), (ra, re)
            else:
                assert va == ve, (ra, re)
