"""Run reference SQL in DuckDB over a folder of tables and compare with a DataFrame."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "inquiry_catalogue", "manifest_rows", "page_blocks", "label_sheet", "posts", "listing_pages",
    "hansard_pages", "debate_titles", "page_metadata", "lexicon_weights", "stop_words", "manifest_overrides",
    "article_pages", "submission_files",
]


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(con, sql: str, columns: list[str], digits: int = 9) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=repr)


def rows_of_df(df, columns: list[str], digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()), key=repr)


def difference(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"


def same(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-8) -> bool:
    """Equal as multisets, with floats compared within a tolerance."""
    if len(got) != len(want):
        return False

    def key(r):
        return repr(tuple("<f>" if isinstance(v, float) else v for v in r))

    g = sorted(got, key=lambda r: (key(r), repr(r)))
    w = sorted(want, key=lambda r: (key(r), repr(r)))
    for a, b in zip(g, w):
        if key(a) != key(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
    return True
