"""Stored profiles: days merged once, interrupted streams, drift between days, feed layouts."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from feed_model import files, kept
from fieldscope.operators.roles import split_roles
from fieldscope.plans import incremental
from fieldscope.plans import warehouse as wh
from fieldscope.plans.incremental import merge_days, outside_days, profile_drift, report_from_state
from fieldscope.plans.profile import profile


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_merged_days_are_left_out_of_the_scan(spark, tmp_path):
    path, state = str(tmp_path / "rows"), str(tmp_path / "state")
    at = F.timestamp_micros((F.col("id") % 5 + 20_000) * 86_400_000_000 + F.col("id"))
    spark.range(60).select(at.alias("at"), (F.col("id") % 7).cast("string").alias("word"), "id").write.parquet(path)
    df = spark.read.parquet(path)
    first = merge_days(df.where("id % 5 < 2"), "at", state)
    second = merge_days(df, "at", state)
    assert sorted(first) == ["2024-10-04", "2024-10-05"] and sorted(second) == ["2024-10-06", "2024-10-07", "2024-10-08"]
    assert merge_days(df, "at", state) == []
    assert_same_rows(rows(report_from_state(spark, state, *split_roles(df))), rows(profile(df)), 1e-9)
    plan = df.where(outside_days("at", [20_000, 20_001]))._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1]
    assert "LessThan(at,2024-10-04" in pushed and "GreaterThanOrEqual(at,2024-10-06" in pushed, pushed


def test_days_outside_ranges(spark):
    df = spark.range(-3, 12).select(F.timestamp_micros(F.col("id") * 86_400_000_000 + F.lit(5)).alias("at"), "id")
    df = df.union(spark.sql("SELECT CAST(NULL AS timestamp), 99L"))
    assert {r["id"] for r in df.where(outside_days("at", [0, 1, 2, 5, 8, 7])).collect()} == {-3, -2, -1, 3, 4, 6, 9, 10, 11, 99}


def test_drift_between_stored_days(spark):
    one, two, three = (datetime.date(2025, 1, d) for d in (1, 2, 9))
    nan = float("nan")
    stored = [
        (None, "c", "x", "Frequency", 7.0),
        (one, "c", "x", "Frequency", 1.0),
        (one, "c", None, "Frequency", 2.0),
        (one, "n", "Number", "stddev", None),
        (two, "c", None, "Frequency", 2.0),
        (two, "c", "X", "Frequency", 3.0),
        (two, "n", "Number", "stddev", nan),
        (three, "c", "X", "Frequency", 4.0),
    ]
    df = spark.createDataFrame(stored, "on date, Column_Name string, Column_Value string, Stats_Type string, Stats_Value double")
    expected = [
        (two, one, "c", "x", "Frequency", "vanished", 1.0, None),
        (two, one, "c", None, "Frequency", "kept", 2.0, 2.0),
        (two, one, "c", "X", "Frequency", "new", None, 3.0),
        (two, one, "n", "Number", "stddev", "kept", None, nan),
        (three, two, "c", None, "Frequency", "vanished", 2.0, None),
        (three, two, "c", "X", "Frequency", "kept", 3.0, 4.0),
        (three, two, "n", "Number", "stddev", "vanished", nan, None),
    ]
    drift = profile_drift(df, "on")
    assert drift.columns[:2] == ["on", "previous_on"]
    assert_same_rows(rows(drift), expected)
    assert rows(profile_drift(df.where("on IS NULL"), "on")) == []


def test_layout_profiles_count_every_kept_line(spark):
    folder = data_dir("sf0.001")
    expected = Counter()
    for lines in files([r.asDict() for r in wh.table(spark, folder, wh.LINES).collect()]).values():
        width, regular = kept(lines)
        if width in (4, 6):
            names = ("state", "dealer_code", None, None, "booked_on", "channel")[:width]
            expected.update((width, name, value) for line in regular for name, value in zip(names, line[2]) if name)
    got = wh.layout_profiles(spark, folder)
    frequencies = {(r[0], r[1], r[2]): r[4] for r in got.where("Stats_Type = 'Frequency'").collect()}
    assert frequencies == expected
    numbers = got.where("Column_Value = 'Number' AND Stats_Type IN ('count', 'mean', 'stddev', 'min', 'max')")
    assert {tuple(r)[:2] for r in numbers.collect()} >= {(w, c) for w in (4, 6) for c in ("deals", "revenue")}


def test_text_days_are_kept_as_text(spark, tmp_path):
    df = spark.createDataFrame([("007", "x"), ("08", "x"), ("7", "y"), (None, "z")], "day string, k string")
    stored = incremental.upsert_daily_profiles(df, "day", str(tmp_path / "daily"))
    assert {(r["day"], r["Column_Value"]) for r in stored.collect()} == {("007", "x"), ("08", "x"), ("7", "y"), (None, "z")}


def test_a_grouped_profile_counts_every_value_once(spark):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda kind: read.add(1) or kind, "string").asNondeterministic()
    plain = spark.createDataFrame([(i % 3 or None, f"k{i % 4}") for i in range(40)], "part int, kind string")
    got = rows(profile(plain.withColumn("kind", seen("kind")), by=["part"]))
    assert read.value == 40
    assert sorted(r[4] for r in got if r[0] is None and r[3] == "Frequency") == [3.0, 3.0, 4.0, 4.0]
    assert {r[4] for r in got if r[0] is None and r[3] == "Percentage"} == {21.43, 28.57}
