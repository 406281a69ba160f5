"""Helpers for comparing a DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

TABLES = ["prices", "products", "card_sets", "rarity_tiers", "release_overrides", "price_docs"]


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over ``<root>/<table>.parquet`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows, numbers compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"column counts differ: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{ra} != {re_}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"
