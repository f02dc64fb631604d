"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "dealer_activity", "dealer_lines", "dealer_scorecards", "dealers", "profile_requests",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", v)
    if v is None:
        return ("n", None)
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).hex())
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return ("s", str(v.astimezone(datetime.timezone.utc).replace(tzinfo=None)))
    return ("s", str(v))


def _sort_text(kind, value):
    if value is None:
        return ""
    if kind != "f":
        return str(value)
    if math.isinf(value) or value == int(value):
        return repr(value)
    # Near-equal floats sort alike: nine significant digits.
    return f"{value:.8e}"


def _key(row):
    return tuple((k, _sort_text(k, v)) for k, v in (_norm(x) for x in row))


def _close(a, b, rel):
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka != kb:
        return False
    if ka == "f" and va is not None and vb is not None:
        if math.isinf(va) or math.isinf(vb):
            return va == vb
        return abs(va - vb) <= rel * max(1.0, abs(va), abs(vb))
    return va == vb


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality, floats within a relative tolerance (NaN equals NaN)."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {x} != expected {y}"
