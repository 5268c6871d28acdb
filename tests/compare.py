"""Compare a Spark result with an expected row set as multisets, floats within tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(actual_rows, expected_rows, columns=None):
    """Multiset equality of two row lists."""
    act = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(act) == len(exp), f"row count {len(act)} != expected {len(exp)}"
    for i, (x, y) in enumerate(zip(act, exp)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert same(p, q), f"row {i} column {name}: {p!r} != {q!r}\n  got  {x}\n  want {y}"


def assert_matches_sql(df, con, sql):
    """Compare a DataFrame with a DuckDB statement, column order included."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (
        f"columns {df.columns} != {rel.columns}"
    )
    assert_rows_equal([tuple(r) for r in df.collect()], rel.fetchall(), df.columns)
