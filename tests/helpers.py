"""Comparison helpers for test results."""

from __future__ import annotations

import math


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-9) -> bool:
    """Multisets of rows equal, floats compared with a tolerance."""
    if len(actual) != len(expected):
        return False
    a = sorted((tuple(r) for r in actual), key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif u != v:
                return False
    return True


def diff_rows(actual, expected, limit=5):
    a = sorted((tuple(r) for r in actual), key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    out = []
    for x, y in zip(a, b):
        if not same_rows([x], [y]):
            out.append((x, y))
            if len(out) >= limit:
                break
    return out
