"""Rows compared regardless of their order."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
