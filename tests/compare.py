"""Compare a Spark result with a DuckDB result row by row, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _normalise(value.tolist())
    if isinstance(value, dict):
        return tuple(_normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_normalise(v) for v in value.asDict().values())
    if hasattr(value, "item"):
        return value.item()
    return value


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(frame: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    records = frame[list(columns)].astype(object).where(frame[list(columns)].notna(), None)
    return [tuple(_normalise(v) for v in row) for row in records.itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, key: Sequence[str] | None = None) -> None:
    """Both results hold the same rows (as multisets), compared column by column."""
    columns = spark_df.columns
    assert list(duck_frame.columns) == list(columns), (list(duck_frame.columns), columns)
    got = [tuple(_normalise(v) for v in r) for r in spark_df.collect()]
    want = rows_of(duck_frame, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        got.sort(key=lambda r: _sort_key(tuple(r[i] for i in idx)))
        want.sort(key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"\n got  {g}\n want {w}"
