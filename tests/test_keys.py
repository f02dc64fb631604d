"""Key discovery against trying every set of columns."""

import random
from itertools import combinations

import pytest

from fieldscope.operators import keys
from fieldscope.operators.keys import minimal_keys


def all_keys(rows, names):
    rows, keys = set(rows), []
    for size in (1, 2, 3):
        for own in combinations(range(len(names)), size):
            if not any(set(k) <= set(own) for k in keys) and len({tuple(r[c] for c in own) for r in rows}) == len(rows):
                keys.append(own)
    return {(";".join(names[c] for c in k), sum(any(r[c] is None for c in k) for r in rows)) for k in keys}


@pytest.mark.parametrize("sample_rows", [20, 20_000])
def test_keys_equal_all_sets(spark, sample_rows):
    rng = random.Random(5)
    names = ["a", "b", "c 1", "d", "e", "text"]
    rows = [(i // 20, i % 20, rng.choice([None, *range(30)]), rng.randrange(25), rng.randrange(4), rng.choice(["x", "X", "x ", None])) for i in range(300)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "a int, b int, `c 1` int, d bigint, e tinyint, text string")
    found = [tuple(r) for r in minimal_keys(df, sample_rows=sample_rows).collect()]
    assert len(found) == len(set(found)) and set(found) == all_keys(rows, names)
    assert ("a;b", 0) in found


def test_keys_of_few_rows(spark):
    df = spark.createDataFrame([(0.0, None), (-0.0, None)], "x double, y string")
    assert sorted(map(tuple, minimal_keys(df).collect())) == [("x", 0), ("y", 1)]
    assert sorted(map(tuple, minimal_keys(df.limit(0)).collect())) == [("x", 0), ("y", 0)]
    assert minimal_keys(spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2)], "x int, y int"), largest=1).collect() == []


def test_sets_with_a_column_that_seldom_repeats_are_tested_on_few_rows(spark, monkeypatch):
    rng = random.Random(7)
    names = ["at", *"abcdefgh"]
    rows = [(i if i % 50 else i // 100, *[rng.randrange(3) for _ in "abcdefgh"]) for i in range(3000)]
    tested = []
    whole = keys._unique
    monkeypatch.setattr(keys, "_unique", lambda among, sets: tested.append(among.count() * len(sets)) or whole(among, sets))
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    found = {tuple(r) for r in minimal_keys(df, sample_rows=50).collect()}
    assert found == all_keys(rows, names)
    assert sum(tested) < 5 * len(set(rows))
