"""Quartiles from stored sketches against the ranks of all values."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from fieldscope.plans.stored_quantiles import store_days, stored_quartiles


def test_quartiles_of_months_and_all_time(spark, tmp_path):
    rng = random.Random(8)
    start = datetime.datetime(2025, 1, 20)
    rows = [(start + datetime.timedelta(hours=rng.randrange(24 * 60)), rng.choice([rng.gauss(0, 9), 1.0, None, math.nan, math.inf]), rng.randrange(5), None) for _ in range(30_000)]
    df = spark.createDataFrame(rows, "at timestamp, x double, n int, missing int")
    state, columns = str(tmp_path / "state"), ["x", "n", "missing"]
    assert stored_quartiles(spark, state).collect() == []
    early = df.where(F.col("at") < "2025-02-10")
    assert store_days(early, "at", columns, state) == 21
    assert store_days(df, "at", columns, state) == 39
    assert store_days(df, "at", columns, state) == 0
    found = {(r[0], r[1]): tuple(r)[2:] for r in stored_quartiles(spark, state).collect()}
    assert set(found) == {(p, c) for p in ("all", "2025-01", "2025-02", "2025-03") for c in columns}
    for (period, column), (count, *quartiles) in found.items():
        at = columns.index(column) + 1
        values = [r[at] for r in rows if period in ("all", r[0].strftime("%Y-%m")) and r[at] is not None and not math.isnan(r[at])]
        assert count == len(values)
        if not values:
            assert quartiles == [None] * 3
            continue
        for share, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in values
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below + 1 - 0.01 * count - 1 <= share * count <= upto + 0.01 * count + 1


def test_unknown_column(spark, tmp_path):
    with pytest.raises(ValueError):
        store_days(spark.createDataFrame([], "at timestamp"), "at", ["x"], str(tmp_path / "state"))
