"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _clean(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row, digits: int = 6):
    key = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.{digits}g}")
        key.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(key)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, duck_rel, digits: int = 9) -> None:
    """Same column names, same number of rows and the same multiset of rows.

    Numbers are compared with a relative tolerance of 10^-digits.
    """
    left = spark_df.toPandas()
    right = duck_rel.df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows = sorted((tuple(_clean(v) for v in r) for r in left.astype(object).itertuples(index=False)), key=_sort_key)
    rrows = sorted((tuple(_clean(v) for v in r) for r in right.astype(object).itertuples(index=False)), key=_sort_key)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    rel = 10.0 ** (-digits)
    bad = [(a, b) for a, b in zip(lrows, rrows) if not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
