"""Comparison helpers: Spark results against DuckDB statements or brute force."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "admission_lines", "scoring_requests", "category_codes", "ensemble_nodes", "icd_chapters", "holdout_scores",
)


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_bag(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits=9, label=""):
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())}; missing {missing}; extra {extra}")
