"""Correlations, two-way frequencies, associations, overlaps and subtotals against plain versions."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, data_dir
from fieldscope.operators.correlation import correlations
from fieldscope.operators.crosstabs import _singles_together, associations, cross_frequencies
from fieldscope.operators.overlaps import column_overlaps
from fieldscope.operators.summary import summaries, summaries_by_level
from fieldscope.plans import warehouse as wh


def plain_correlation(a, b):
    both = [(x, y) for x, y in zip(a, b) if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
    if len(both) < 2 or len({x for x, _ in both}) == 1 or len({y for _, y in both}) == 1:
        return len(both), None
    if any(math.isinf(v) for pair in both for v in pair):
        return len(both), math.nan
    return len(both), float(np.corrcoef(np.array(both).T)[0, 1])


def test_correlations_of_awkward_columns(spark):
    rng = random.Random(3)
    n = 400
    x = [rng.gauss(0, 1) for _ in range(n)]
    columns = {
        "x": x,
        "x again": [3 * v + 7 for v in x],
        "noisy": [v + rng.gauss(0, 1) if rng.random() < 0.7 else None for v in x],
        "large": [1e9 + v for v in x],
        "constant": [0.1] * n,
        "nearly constant": [5.0] * (n - 1) + [5.5],
        "with nan": [math.nan if i % 3 else v for i, v in enumerate(x)],
        "with infinity": [math.inf if i == 9 else v for i, v in enumerate(x)],
        "all infinite": [math.inf] * n,
        "missing": [None] * n,
        "once": [1.0] + [None] * (n - 1),
    }
    names = list(columns)
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` double" for c in names)).repartition(7)
    got = {(r[0], r[1]): (r[2], r[3]) for r in correlations(df, names).collect()}
    assert list(got) and set(got) == set(combinations(names, 2))
    for (a, b), (pairs, value) in got.items():
        expected_pairs, expected = plain_correlation(columns[a], columns[b])
        assert pairs == expected_pairs, (a, b)
        if expected is None or math.isnan(expected):
            assert value is expected or math.isnan(value), (a, b)
        else:
            assert value == pytest.approx(expected, abs=1e-6), (a, b)


def test_correlations_without_rows(spark):
    df = spark.createDataFrame([], "a int, b double, c float")
    assert sorted(map(tuple, correlations(df, ["a", "b", "c", "a"]).collect())) == [("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    with pytest.raises(ValueError):
        correlations(df, ["d"])


def test_scorecard_correlations_match_pandas(spark):
    folder = data_dir("sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in wh.scorecard_correlations(spark, folder).collect()}
    frame = pd.read_parquet(f"{folder}/dealer_scorecards.parquet")
    names = [c for c in frame if c[0] in "qk" and c[1:].isdigit()]
    frame = frame[names].astype("float64")
    expected = frame.corr()
    assert set(got) == set(combinations(names, 2)) and len(got) == 2016
    for (a, b), (pairs, value) in got.items():
        assert pairs == (frame[a].notna() & frame[b].notna()).sum()
        assert value is None if math.isnan(expected[a][b]) else value == pytest.approx(expected[a][b], abs=1e-9)


ROWS = [("a", "x", 1), ("a", "x", 1), ("a", None, 2), (None, "x", 1), (None, None, None), ("b", "", 2), ("a", "y", 3)]


def test_cross_frequencies(spark):
    df = spark.createDataFrame(ROWS, "pair string, `the column` string, n tinyint")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cross_frequencies(df, [("pair", "the column"), ("the column", "pair"), ("n", "pair")]).collect()}

    def half_up(n, total):
        return (20000 * n + total) // (2 * total) / 100

    def text(value):
        return None if value is None else str(value)

    expected = {}
    for names, (i, j) in {("pair", "the column"): (0, 1), ("the column", "pair"): (1, 0), ("n", "pair"): (2, 0)}.items():
        joint = Counter((r[i], r[j]) for r in ROWS)
        for (a, b), n in joint.items():
            row, column = sum(r[i] == a for r in ROWS), sum(r[j] == b for r in ROWS)
            expected[(*names, text(a), text(b))] = (n, half_up(n, len(ROWS)), half_up(n, row), half_up(n, column))
    assert got == expected


def test_associations_equal_full_tables(spark):
    rng = random.Random(4)
    rows = [
        (a := rng.choice("abc"), rng.choice([a, "d", None]), rng.random() < 0.3, [a, None][: rng.randrange(3)], "same", str(i))
        for i in range(300)
    ]
    names = ["a", "b", "flag", "list", "constant", "unique"]
    df = spark.createDataFrame(rows, "a string, b string, flag boolean, list array<string>, constant string, unique string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in associations(df, names).collect()}
    assert set(got) == set(combinations(names, 2))
    for (one, other), (degrees, chi_square, v) in got.items():
        left, right = ([repr(r[names.index(c)]) for r in rows] for c in (one, other))
        r, c, joint = Counter(left), Counter(right), Counter(zip(left, right))
        if min(len(r), len(c)) == 1:
            assert (degrees, chi_square, v) == (0, None, None)
            continue
        full = sum((joint[a, b] - r[a] * c[b] / 300) ** 2 / (r[a] * c[b] / 300) for a in r for b in c)
        assert degrees == (len(r) - 1) * (len(c) - 1)
        assert chi_square == pytest.approx(full, rel=1e-9)
        assert v == pytest.approx(math.sqrt(full / (300 * (min(len(r), len(c)) - 1))), rel=1e-9)
    assert [tuple(r) for r in associations(df.limit(0), ["a", "b"]).collect()] == [("a", "b", 0, None, None)]


def test_values_that_occur_once_make_no_cell_each(spark):
    hashes = spark.range(1000).selectExpr("CASE WHEN id < 4 THEN 7 ELSE id + 9 END AS c0", "id % 5 AS c1")
    repeated = spark.createDataFrame([(0, 7, 4), *((1, i, 200) for i in range(5))], "j int, b bigint, n_b bigint")
    cells = Counter(tuple(r) for r in _singles_together(hashes, repeated, [0]).collect())
    assert cells == {**{(7, i): 1 for i in range(4)}, **{(None, i): 199 for i in range(4)}, (None, 4): 200}


def test_overlaps(spark):
    values = {
        ("one", "k"): ["a", "a", "b", None, ""],
        ("one", "K 2"): ["b", "B", "b ", None, None],
        ("two", "k"): ["a", "", "c", "a", "d"],
        ("two", "alone"): ["q", None, None, None, None],
    }
    tables = {
        "one": spark.createDataFrame(list(zip(values["one", "k"], values["one", "K 2"], range(5))), "k string, `K 2` string, n int"),
        "two": spark.createDataFrame(list(zip(values["two", "k"], values["two", "alone"])), "k string, alone string"),
        "numbers": spark.range(3),
    }
    expected = []
    for a, left in values.items():
        for b, right in values.items():
            shared = (set(left) & set(right)) - {None}
            if a != b and shared:
                expected.append((*a, *b, len(set(left) - {None}), len(shared), sum(v in shared for v in left)))
    assert sorted(map(tuple, column_overlaps(spark, tables).collect())) == sorted(expected)
    assert column_overlaps(spark, {"numbers": spark.range(3)}).collect() == []


def test_levels_equal_separate_summaries(spark):
    nan = math.nan
    rows = [("a", "x", 1.0, 1), ("a", None, 2.5, None), (None, "x", nan, 3), (None, None, None, 4), ("b", "x", -0.0, 5), ("a", "x", math.inf, 6)]
    df = spark.createDataFrame(rows, "k string, channel string, v double, n int")
    got = summaries_by_level(df, ["v", "n"], [[], ["k"], ["channel"], ["k", "channel"]])
    assert got.columns == ["level", "k", "channel", "column_name", "count", "mean", "stddev", "min", "max"]
    expected = []
    for keys in ([], ["k"], ["channel"], ["k", "channel"]):
        level = {}
        for r in summaries(df, ["v", "n"], keys).collect():
            level.setdefault((r["k"] if "k" in keys else None, r["channel"] if "channel" in keys else None, r["Column_Name"]), {})[r["Stats_Type"]] = r["Stats_Value"]
        expected += [(",".join(keys) or "all", *group, *(s[x] for x in ("count", "mean", "stddev", "min", "max"))) for group, s in level.items()]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_counts_of_levels_add_up(spark):
    found = wh.activity_summaries_by_level(spark, data_dir("sf0.01")).toPandas()
    per_level = found.groupby(["level", "column_name"])["count"].sum().unstack(0)
    assert per_level.nunique(axis=1).eq(1).all() and per_level.shape == (6, 4)
