"""Edge behaviour of the report: NULLs, empty input, NaN, rounding, types, names."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from fieldscope.functions.text import split_fields
from fieldscope.operators.frequency import frequencies, value_percentages
from fieldscope.operators.roles import split_roles
from fieldscope.operators.summary import column_summary, summaries
from fieldscope.plans.incremental import incremental_profile
from fieldscope.plans.profile import profile, profile_categorical, profile_numeric
from fieldscope.plans.report import REPORT_SCHEMA
from fieldscope.sources.sinks import read_report, write_report


def rows(report):
    return {(r[0], r[1], r[2]): r[3] for r in report.collect()}


def test_null_is_a_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3), ("", None)], "k string, x int")
    out = rows(profile(df))
    assert out[("k", "a", "Percentage")] == 50.0
    assert out[("k", None, "Percentage")] == 25.0
    assert out[("k", "", "Percentage")] == 25.0
    assert out[("x", "Number", "count")] == 2
    assert out[("x", "Number", "mean")] == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, x int")
    out = rows(profile(df))
    assert out == {
        ("x", "Number", "count"): 0,
        ("x", "Number", "mean"): None,
        ("x", "Number", "stddev"): None,
        ("x", "Number", "min"): None,
        ("x", "Number", "max"): None,
    }


def test_one_row_has_null_stddev(spark):
    out = rows(summaries(spark.createDataFrame([(5,)], "x int"), ["x"]))
    assert out[("x", "Number", "stddev")] is None


def test_nan(spark):
    out = rows(summaries(spark.createDataFrame([(1.0,), (float("nan"),)], "x double"), ["x"]))
    assert out[("x", "Number", "count")] == 2
    assert out[("x", "Number", "min")] == 1
    assert math.isnan(out[("x", "Number", "mean")])
    assert math.isnan(out[("x", "Number", "stddev")])
    assert math.isnan(out[("x", "Number", "max")])


def test_negative_zero_reported_as_zero(spark):
    r = column_summary(spark.createDataFrame([(-0.0,), (0.0,)], "x double"), "x").first()
    assert math.copysign(1.0, r["min"]) == 1.0
    out = rows(frequencies(spark.createDataFrame([(-0.0,), (0.0,)], "x double"), ["x"]))
    assert out == {("x", "0.0", "Frequency"): 2, ("x", "0.0", "Percentage"): 100.0}


def test_rounding_tie(spark):
    df = spark.createDataFrame([("a",)] + [("b",)] * 31, "k string")
    out = rows(profile(df))
    assert out[("k", "a", "Percentage")] == 3.13
    assert out[("k", "b", "Percentage")] == 96.88
    pct = value_percentages(df, "k").collect()
    assert {r["k"]: str(r["Percentage"]) for r in pct} == {"a": "3.13", "b": "96.88"}


def test_mixed_types(spark):
    df = spark.sql(
        """SELECT CAST(1 AS TINYINT) AS t, true AS b, DATE'2024-02-29' AS d,
                  TIMESTAMP'2024-03-01 12:00:00.5' AS ts, X'0aff' AS bin,
                  array('x', 'é') AS arr, map('b', 1, 'a', 2) AS m,
                  named_struct('p', CAST(NULL AS STRING), 'q', 1) AS st"""
    )
    numeric, categorical = split_roles(df)
    assert numeric == ["t"]
    report = profile(df)
    assert [(f.name, f.dataType) for f in report.schema] == [(f.name, f.dataType) for f in REPORT_SCHEMA]
    labels = {r[0]: r[1] for r in report.filter("Stats_Type = 'Frequency'").collect()}
    assert labels == {
        "b": "true",
        "d": "2024-02-29",
        "ts": "2024-03-01 12:00:00.5",
        "bin": "0AFF",
        "arr": '["x","é"]',
        "m": '{"a":2,"b":1}',
        "st": '{"q":1}',
    }


def test_timestamp_label_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 1, 1, 0, 0, 0, 120000),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The value was created in UTC above; the label must stay UTC.
        label = profile(df.selectExpr("ts")).filter("Stats_Type = 'Frequency'").first()[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert label == "2024-01-01 00:00:00.12"


def test_one_role_only(spark):
    text_only = spark.createDataFrame([("a",)], "k string")
    assert profile_numeric(text_only).count() == 0
    assert profile(text_only).count() == 2
    numbers_only = spark.createDataFrame([(1,)], "x int")
    assert profile_categorical(numbers_only).count() == 0
    assert profile(numbers_only).count() == 5


def test_bad_requests(spark):
    df = spark.createDataFrame([("a", 1)], "k string, x int")
    with pytest.raises(ValueError):
        profile(df, subset=["nope"])
    with pytest.raises(ValueError):
        frequencies(df, ["k"], ["Median"])
    with pytest.raises(ValueError):
        frequencies(df, ["k"], [])
    assert profile(df, subset=["k", "k"]).count() == 2


def test_awkward_names(spark):
    df = spark.createDataFrame([("a", "b", "c", 1, "d")], "`count` string, Frequency string, Percentage string, summary int, `a.b` string")
    names = {r[0] for r in profile(df).collect()}
    assert names == {"count", "Frequency", "Percentage", "summary", "a.b"}


def test_numbers_as_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("n/a",)], "x string")
    out = rows(summaries(df, ["x"]))
    assert out[("x", "Number", "count")] == 2
    assert out[("x", "Number", "min")] == 9
    assert out[("x", "Number", "max")] == 10


@pytest.mark.parametrize("width", [1, 7, 65])
def test_empty_table_has_five_rows_per_column(spark, tmp_path, width):
    df = spark.createDataFrame([], ", ".join(f"c{i} double" for i in range(width)))
    expected = {(f"c{i}", "Number", s): 0 if s == "count" else None for i in range(width) for s in ("count", "mean", "stddev", "min", "max")}
    assert rows(summaries(df, df.columns)) == expected
    assert rows(incremental_profile(df, F.lit("b"), str(tmp_path / "state"))) == expected


def test_incremental_profile_with_awkward_keys(spark, tmp_path):
    df = spark.createDataFrame([("x", "007", 1.0), ("y", None, 2.0), ("x", None, 4.0)], "batch string, day string, v double")
    for _ in range(2):
        assert rows(incremental_profile(df, F.col("day"), str(tmp_path / "state"))) == pytest.approx(rows(profile(df)))


def test_column_named_like_a_statistic(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "Frequency string")
    assert {tuple(r)[:2] for r in value_percentages(df, "Frequency").collect()} == {("a", 2), ("b", 1)}


def test_nested_times_keep_microseconds(spark):
    df = spark.sql("SELECT array(timestamp'2025-01-01 00:00:00.000001') t UNION ALL SELECT array(timestamp'2025-01-01 00:00:00.000002')")
    assert len(rows(frequencies(df, ["t"], ["Frequency"]))) == 2


def test_quoted_fields_of_any_length(spark):
    long = "z" * 200_000
    lines = [f'a,"{long}",c', 'a,"q",b\rc', 'a,"x\ny","say ""hi"""\r']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(split_fields(F.col("line"), F.lit(","))).collect()]
    assert got == [["a", long, "c"], ["a", "q", "b\rc"], ["a", "x\ny", 'say "hi"']]


def test_text_report_whose_first_value_has_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("a\r\nb",), ("c\rd",)], "x string")
    report = frequencies(df, ["x"]).orderBy("Column_Value").coalesce(1)
    write_report(report, str(tmp_path / "r"), "csv", "|")
    assert rows(read_report(spark, str(tmp_path / "r"), "csv", "|")) == rows(report)


def test_same_report_with_ansi_off(spark):
    df = spark.createDataFrame(
        [("a", "12", 1.5), (None, "x", None), ("b", "", float("nan")), ("a", "3000000000", -0.0)],
        "k string, t string, x double",
    )
    on = sorted(map(repr, profile(df, infer=True).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = sorted(map(repr, profile(df, infer=True).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off


def test_reports_by_key_keep_awkward_keys(spark, tmp_path):
    from fieldscope.sources.sinks import CSV, read_report, write_reports_by_key

    # Made-up file names holding a slash, an equals sign, a space and non-ASCII text.
    keys = ["feeds/2025-01/a=b.txt", "plain", "with space", "é.csv"]
    rows = [(k, "c", f'v|"{i}"', "Frequency", float(i)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "file_name string, Column_Name string, Column_Value string, Stats_Type string, Stats_Value double")
    target = str(tmp_path / "by-file")
    write_reports_by_key(df, target, "file_name", "|")
    back = read_report(spark, target, CSV, "|").select("file_name", "Column_Name", "Column_Value", "Stats_Type", "Stats_Value")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_equal_maps_have_one_label_at_any_depth(spark):
    one, other = "map('b', 1, 'a', 2)", "map('a', 2, 'b', 1)"
    for shape in ("named_struct('m', {}, 'x', 1)", "array({}, NULL)", "map('k', {})", "array(named_struct('deep', map(1, {})))"):
        df = spark.range(1).selectExpr(f"inline(array(named_struct('v', {shape.format(one)}), named_struct('v', {shape.format(other)})))")
        counts = {r["Column_Value"]: r["Stats_Value"] for r in frequencies(df, ["v"], ["Frequency"]).collect()}
        assert list(counts.values()) == [2.0], counts
        assert '{"a":2,"b":1}' in next(iter(counts))
    missing = spark.sql("SELECT CAST(NULL AS struct<m: map<string, int>>) AS v")
    assert frequencies(missing, ["v"], ["Frequency"]).first()["Column_Value"] is None
