"""Plan shape (one scan per role, pruned reads, no Python) and Hypothesis properties."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldscope.operators.frequency import frequencies
from fieldscope.operators.summary import summaries
from fieldscope.plans.profile import profile


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_scans_do_not_grow_with_width(spark, tmp_path):
    cols = ", ".join([f"CAST(id % {i + 2} AS STRING) AS s{i}" for i in range(20)] + [f"CAST(id * {i} AS DOUBLE) AS d{i}" for i in range(20)])
    path = str(tmp_path / "wide")
    spark.sql(f"SELECT {cols} FROM range(1000)").write.parquet(path)
    df = spark.read.parquet(path)
    plan = final_plan(profile(df))
    # One scan for the frequency half (totals reuse its exchange), one for summaries.
    assert plan.count("FileScan") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_subset_prunes_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.sql("SELECT id, CAST(id % 3 AS STRING) AS k, id * 2.5 AS x, 'pad' AS unused FROM range(100)").write.parquet(path)
    df = spark.read.parquet(path)
    plan = final_plan(profile(df, subset=["k", "x"]))
    schemas = [line for line in plan.split("\n") if "FileScan" in line]
    assert schemas and all("unused" not in s and "id" not in s.split("[")[1].split("]")[0].split(",") for s in schemas)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é", ""])), min_size=1, max_size=60))
def test_counts_and_percentages(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    rows = frequencies(df, ["k"]).collect()
    counts = {r[1]: r[3] for r in rows if r[2] == "Frequency"}
    pcts = [r[3] for r in rows if r[2] == "Percentage"]
    assert sum(counts.values()) == len(values)
    assert set(counts) == set(values)
    assert abs(sum(pcts) - 100.0) <= 0.005 * len(pcts) + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)), min_size=1, max_size=40),
    st.integers(min_value=1, max_value=7),
)
def test_partitioning_does_not_change_summaries(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    one = {r[2]: r[3] for r in summaries(df.coalesce(1), ["x"]).collect()}
    many = {r[2]: r[3] for r in summaries(df.repartition(parts), ["x"]).collect()}
    for stat in ("count", "min", "max"):
        assert (one[stat] == many[stat]) or (one[stat] is not None and math.isnan(one[stat]) and math.isnan(many[stat]))
    for stat in ("mean", "stddev"):
        a, b = one[stat], many[stat]
        if a is None or b is None:
            assert a is None and b is None
        elif math.isnan(a) or math.isnan(b):
            assert math.isnan(a) and math.isnan(b)
        else:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_hot_value_is_counted_whole(spark):
    # One value on a third of the rows: counted exactly, never sampled or capped.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    rows = {r[1]: r[3] for r in frequencies(df.repartition(6), ["k"], ["Frequency"]).collect()}
    assert rows["hot"] == 10000
    assert len(rows) == 20001
