"""A plain-Python model of the feed rules, used as a brute-force check on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def split_line(line: str, sep: str) -> list[str | None] | None:
    """Fields of one line, or None for a blank line."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    fields, i, n = [], 0, len(line)
    while True:
        if line.startswith('"', i):
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if line.startswith('""', j):
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line.startswith(sep, j + 1)):
                fields.append("".join(buf))
                i = j + 1
                if i == n:
                    return fields
                i += len(sep)
                continue
        k = line.find(sep, i)
        token = line[i:] if k < 0 else line[i:k]
        fields.append(token if token != "" else None)
        if k < 0:
            return fields
        i = k + len(sep)


def files(rows):
    """{file_name: [(line_no, line_id, fields)]} of non-blank lines, ordered."""
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        f = split_line(r["line"], r["sep"])
        if f is not None:
            out[r["file_name"]].append((r["line_no"], r["line_id"], f))
    return out


def kept(lines):
    width = len(lines[0][2])
    return width, [l for l in lines if len(l[2]) == width]


def infer(values):
    present = [v for v in values if v is not None]
    if any(re.search(r"[^0-9.+\-]", v) for v in present):
        return "string", 0
    if any(re.search(r"[^0-9]", v) for v in present):
        lost = 0
        for v in present:
            ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v)
            if not ok:
                lost += 1
                continue
            d = Decimal(v)
            q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if q != d or abs(q) >= Decimal("100000000"):
                lost += 1
        return "decimal(10,2)", lost
    lost = sum(1 for v in present if not (-(2**31) <= int(v) < 2**31))
    return "int", lost


def typed(value, kind):
    if value is None:
        return None
    if kind == "int":
        try:
            x = int(value)
        except ValueError:
            return None
        return x if -(2**31) <= x < 2**31 else None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value):
        return None
    try:
        q = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal("100000000") else None


def legacy_row(fields):
    """A line's state, dealer code, deals and revenue under their declared types, or None if it does not fit."""
    if len(fields) != 4:
        return None
    state, dealer_code, deals, revenue = fields
    if deals is not None:
        if not re.fullmatch("[+-]?[0-9]+", deals) or not -(2**31) <= int(deals) < 2**31:
            return None
        deals = int(deals)
    if revenue is not None:
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", revenue):
            return None
        revenue = Decimal(revenue).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        if abs(revenue) >= 10**10:
            return None
    return state, dealer_code, deals, revenue


def profile_file(lines):
    """Report rows (Column_Name, Column_Value, Stats_Type, Stats_Value) of one file."""
    width, rows = kept(lines)
    total = len(rows)
    out = []
    for p in range(width):
        values = [r[2][p] for r in rows]
        kind, _ = infer(values)
        name = f"_{p + 1}"
        if kind == "string":
            for v, n in Counter(values).items():
                out.append((name, v, "Frequency", float(n)))
                out.append((name, v, "Percentage", ((n * 20000 + total) // (2 * total)) / 100))
        else:
            xs = [float(x) for x in (typed(v, kind) for v in values) if x is not None]
            cnt = len(xs)
            mean = sum(xs) / cnt if cnt else None
            sd = (sum((x - mean) ** 2 for x in xs) / (cnt - 1)) ** 0.5 if cnt >= 2 else None
            out += [
                (name, "Number", "count", float(cnt)),
                (name, "Number", "mean", mean),
                (name, "Number", "stddev", sd),
                (name, "Number", "min", min(xs) if xs else None),
                (name, "Number", "max", max(xs) if xs else None),
            ]
    return out
