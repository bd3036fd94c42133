"""Comparing Spark results with reference SQL that DuckDB runs over the same files."""

from __future__ import annotations

import math

import duckdb

RAW = ("users", "posts", "comments", "votes", "badges", "tags", "post_links")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    return v


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, with a relative tolerance on floats."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs oracle {len(duck_rows)}"
    key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in duck_rows), key=key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
