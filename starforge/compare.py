"""Compare a Spark result with a reference result as multisets of rows (for tests and checks)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("str", str(v))


def normalized_rows(rows, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is not None, repr(x)) for x in t))


def diff_results(spark_rows, ref_rows, columns: list[str], limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description of the first differences."""
    a = normalized_rows(spark_rows, columns)
    b = normalized_rows(ref_rows, columns)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only in result: {only_a}; only in reference: {only_b}"
