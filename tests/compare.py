"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def _key(row):
    return tuple("%.6g" % x[1] if x[0] == "f" and x[1] is not None else str(x[1]) for x in row)


def differences(spark_df, duck_result) -> list[str]:
    """Human-readable differences between the two results; empty when they agree."""
    srows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    dcols = [d[0] for d in duck_result.description]
    drows = sorted((tuple(_norm(v) for v in r) for r in duck_result.fetchall()), key=_key)
    out = []
    if spark_df.columns != dcols:
        out.append(f"columns {spark_df.columns} != {dcols}")
    if len(srows) != len(drows):
        out.append(f"row count {len(srows)} != {len(drows)}")
    bad = [(a, b) for a, b in zip(srows, drows)
           if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)))]
    if bad:
        out.append(f"{len(bad)} rows differ, first: {bad[0][0]} != {bad[0][1]}")
    return out
