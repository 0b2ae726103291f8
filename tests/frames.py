"""Order-insensitive, tolerance-aware comparison of result frames."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def to_pandas(spark_df) -> pd.DataFrame:
    rows = spark_df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=spark_df.columns, dtype=object)


def close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    return a == b


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key_digits: int = 6, rel=1e-7, abs_=1e-6):
    """Same columns, same row multiset, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def key(row):
        return tuple(
            (0, "") if v is None else (1, round(v, key_digits)) if isinstance(v, float) and not math.isnan(v)
            else (2, "nan") if isinstance(v, float) else (1, str(v))
            for v in row
        )

    a = sorted(([_clean(v) for v in r] for r in actual.itertuples(index=False)), key=key)
    e = sorted(([_clean(v) for v in r] for r in expected.itertuples(index=False)), key=key)
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re):
            assert close(va, ve, rel, abs_), f"row {i} column {c}: {va!r} != {ve!r}\n{ra}\n{re}"


def sql_frame(con, sql: str) -> pd.DataFrame:
    """Result of DuckDB SQL with NULL kept apart from NaN."""
    table = con.sql(sql).to_arrow_table()
    rows = table.to_pylist()
    return pd.DataFrame(rows, columns=table.column_names, dtype=object)
