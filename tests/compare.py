"""Comparing query results row by row, tolerant only where floating point allows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalise(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = rows_of(actual), rows_of(expected)
    if ordered:
        assert a == e, _diff(a, e)
    else:
        assert Counter(a) == Counter(e), _diff(a, e)


def _diff(a, e) -> str:
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    return f"{len(a)} rows vs {len(e)} expected; extra {extra}; missing {missing}"
