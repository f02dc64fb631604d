"""Feed parsing, checks, inference and per-file profiles against a Python model."""

import re
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

import feed_model as M
from compare import assert_same_rows, data_dir
from fieldscope.functions.text import split_fields
from fieldscope.plans import warehouse as wh
from fieldscope.sources.feed_checks import typed_legacy_lines
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def raw_rows():
    return pq.read_table(f"{data_dir('sf0.01')}/dealer_lines.parquet").to_pylist()


def test_split_rules(spark):
    cases = [
        ('a|b||"c|d"|"x""y"""|e"f|', "|", ["a", "b", None, "c|d", 'x"y"', 'e"f', None]),
        ("a::b:::c::", "::", ["a", "b", ":c", None]),
        (" 42;;x\r", ";", [" 42", None, "x"]),
        ('"showroom\t"\tx', "\t", ["showroom\t", "x"]),
    ]
    df = spark.createDataFrame([(l, s) for l, s, _ in cases], "line string, sep string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.col("sep"))).collect()]
    assert got == [e for _, _, e in cases]
    assert [M.split_line(l, s) for l, s, _ in cases] == [e for _, _, e in cases]


def test_split_feed_lines_matches_model(spark, raw_rows):
    got = {r["line_id"]: list(r["fields"]) for r in wh.feed_split_lines(spark, data_dir("sf0.01")).collect()}
    expected = {}
    for r in raw_rows:
        f = M.split_line(r["line"], r["sep"])
        if f is not None:
            expected[r["line_id"]] = f
    assert got == expected


def test_feed_checks_match_model(spark, raw_rows):
    got = {r["file_name"]: r.asDict() for r in wh.feed_checks(spark, data_dir("sf0.01")).collect()}
    by_file = {}
    for r in sorted(raw_rows, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r)
    assert set(got) == set(by_file)
    for name, rows in by_file.items():
        texts = [r["line"][:-1] if r["line"].endswith("\r") else r["line"] for r in rows]
        nonblank = [(t, M.split_line(t, r["sep"])) for t, r in zip(texts, rows) if t != ""]
        width = len(nonblank[0][1]) if nonblank else None
        seen, repeated = set(), 0
        for t, _ in nonblank:
            repeated += t in seen
            seen.add(t)
        g = got[name]
        assert g["lines"] == len(rows)
        assert g["blank_lines"] == len(rows) - len(nonblank)
        assert g["width"] == width
        assert g["ragged_lines"] == sum(1 for _, f in nonblank if len(f) != width)
        assert g["repeated_lines"] == repeated
        assert g["crlf"] == any(r["line"].endswith("\r") for r in rows)
        assert g["has_header"] == (bool(nonblank) and len(nonblank[0][1]) > 1 and nonblank[0][1][1] == "dealer")


def test_inferred_types_match_model(spark, raw_rows):
    got = {(r[0], r[1]): (r[2], r[3]) for r in wh.feed_inferred_types(spark, data_dir("sf0.01")).collect()}
    expected = {}
    for name, lines in M.files(raw_rows).items():
        width, rows = M.kept(lines)
        for p in range(width):
            expected[(name, f"_{p + 1}")] = M.infer([r[2][p] for r in rows])
    assert got == expected


def test_profile_inferred_matches_model(spark, raw_rows):
    got = [tuple(r) for r in wh.feed_profiles(spark, data_dir("sf0.01")).collect()]
    expected = [(name,) + row for name, lines in M.files(raw_rows).items() for row in M.profile_file(lines)]
    assert_same_rows(got, expected, 1e-9)


def test_named_and_typed_scans(spark, raw_rows):
    folder = data_dir("sf0.01")
    named = {r["line_id"]: r for r in wh.feed_named_lines(spark, folder).collect()}
    typed = {r["line_id"]: r for r in wh.feed_typed_legacy_lines(spark, folder).collect()}
    quarantine = {r["line_id"] for r in wh.feed_typed_legacy_quarantine(spark, folder).collect()}
    expected_named, expected_typed, expected_quarantine = {}, {}, set()
    for name, lines in M.files(raw_rows).items():
        width, rows = M.kept(lines)
        kept_ids = {r[1] for r in rows}
        for _, line_id, fields in lines:
            if width in (4, 6) and line_id in kept_ids:
                expected_named[line_id] = (line_id, name, *fields, *[None] * (6 - width))
            if width == 4:
                row = M.legacy_row(fields)
                if row is None:
                    expected_quarantine.add(line_id)
                else:
                    expected_typed[line_id] = (line_id, *row)
    assert expected_typed, "legacy files exist in the sample"
    assert {k: tuple(r) for k, r in named.items()} == expected_named
    assert {k: tuple(r) for k, r in typed.items()} == expected_typed
    assert quarantine == expected_quarantine


def test_declared_schema_of_awkward_numbers(spark):
    # Lines made up to stand at the edges of the declared types.
    fields = [
        ("TX", "A1", "007", "0000000000012.50"),
        ("TX", "A1", "+5", ".5"),
        ("TX", "A1", "-2147483648", "-.49"),
        ("TX", "A1", "2147483648", "1"),
        ("TX", "A1", "", "9999999999.4"),
        ("TX", "A1", "3", "9999999999.5"),
        ("TX", "A1", "1.0", "1"),
        ("TX", "A1", " 42", "5."),
        ("TX", "A1", "4", "9.3e+03"),
        ("", "", "", ""),
    ]
    rows = [(i, "f", i, ";", ";".join(x)) for i, x in enumerate(fields)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, sep string, line string")
    typed, quarantine = typed_legacy_lines(lines)
    expected = {i: M.legacy_row([x or None for x in row]) for i, row in enumerate(fields)}
    assert {r["line_id"]: tuple(r)[1:] for r in typed.collect()} == {i: row for i, row in expected.items() if row}
    assert {r["line_id"] for r in quarantine.collect()} == {i for i, row in expected.items() if not row}


def test_patterns_match_model(spark, raw_rows):
    got = [tuple(r) for r in wh.feed_value_patterns(spark, data_dir("sf0.01")).collect()]
    expected = []
    for name, lines in M.files(raw_rows).items():
        width, rows = M.kept(lines)
        for p in range(width):
            by_pattern = {}
            for value in (r[2][p] for r in rows if r[2][p] is not None):
                shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))
                by_pattern.setdefault(shape, []).append(value)
            widest = {M.infer(values)[0] for values in by_pattern.values()} or {"int"}
            assert M.infer([r[2][p] for r in rows])[0] == next(t for t in ("string", "decimal(10,2)", "int") if t in widest)
            expected += [(name, f"_{p + 1}", s, len(v), min(v), M.infer(v)[0]) for s, v in by_pattern.items()]
    assert sorted(got) == sorted(expected)


def test_apply_types_to_largest_file_matches_model(spark, raw_rows):
    folder = data_dir("sf0.01")
    name = wh.largest_feed_file(spark, folder)
    typed = wh.largest_feed_typed(spark, folder)
    lines = M.files(raw_rows)[name]
    width, rows = M.kept(lines)
    kinds = [M.infer([r[2][p] for r in rows])[0] for p in range(width)]
    assert [f.dataType.simpleString() for f in typed.schema] == kinds
    expected = [tuple(v if k == "string" else M.typed(v, k) for v, k in zip(r[2], kinds)) for r in rows]
    got = [tuple(r) for r in typed.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    lossless = wh.largest_feed_typed_lossless(spark, folder)
    for field, kind in zip(lossless.schema, kinds):
        lost = M.infer([r[2][int(field.name[1:]) - 1] for r in rows])[1]
        assert field.dataType.simpleString() == ("string" if lost else kind)


def test_convert_feeds_round_trip(spark, raw_rows):
    got = {r["file_name"]: (r["types"], r["rows"]) for r in wh.feeds_to_parquet(spark, data_dir("sf0.01")).collect()}
    for name, lines in M.files(raw_rows).items():
        width, rows = M.kept(lines)
        kinds = [M.infer([r[2][p] for r in rows])[0] for p in range(width)]
        assert got[name] == (",".join(kinds), len(rows))


def plain_summary(name, values):
    """The five summary rows of a column of numbers."""
    found = {"count": float(len(values)), "mean": statistics.fmean(values), "stddev": statistics.stdev(values), "min": min(values), "max": max(values)}
    return [(name, "Number", stat, value) for stat, value in found.items()]


def test_number_summaries_match_model(spark, raw_rows):
    number = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    expected = []
    for at in (2, 3):
        texts = [f[at] for lines in M.files(raw_rows).values() for _, _, f in lines if len(f) > at and f[at] is not None]
        expected += plain_summary(f"_{at + 1}", [float(t) for t in texts if number.fullmatch(t)])
    assert_same_rows([tuple(r) for r in wh.feed_number_summaries(spark, data_dir("sf0.01")).collect()], expected, 1e-9)


def test_declared_profile_matches_model(spark, raw_rows):
    legacy = [M.legacy_row(f) for lines in M.files(raw_rows).values() if M.kept(lines)[0] == 4 for _, _, f in lines]
    rows = [r for r in legacy if r is not None]
    expected = []
    for at, name in enumerate(("state", "dealer_code")):
        for value, n in Counter(r[at] for r in rows).items():
            expected += [(name, value, "Frequency", float(n)), (name, value, "Percentage", (20000 * n + len(rows)) // (2 * len(rows)) / 100)]
    for at, name in ((2, "deals"), (3, "revenue")):
        expected += plain_summary(name, [float(r[at]) for r in rows if r[at] is not None])
    assert_same_rows([tuple(r) for r in wh.legacy_declared_profile(spark, data_dir("sf0.01")).collect()], expected, 1e-9)


def test_roles_of_all_columns(spark):
    found = {(r[0], r[1]): tuple(r)[2:] for r in wh.domain_column_roles(spark, data_dir("sf0.01")).collect()}
    numeric = {"int8", "int16", "int32", "int64", "float", "double"}
    columns = 0
    for table in wh.DOMAIN_TABLES:
        for position, field in enumerate(pq.read_schema(f"{data_dir('sf0.01')}/{table}.parquet"), start=1):
            role = "numeric" if str(field.type) in numeric or str(field.type).startswith("decimal") else "categorical"
            assert (found[table, field.name][0], found[table, field.name][2]) == (position, role)
            columns += 1
    assert len(found) == columns and found["dealer_activity", "revenue"][1] == "decimal(12,2)"
