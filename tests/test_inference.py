"""Inference rule cases: type, values after the cast and values lost."""

from decimal import Decimal

import pytest

from fieldscope.operators.inference import apply_inferred_types, infer_types

CASES = [
    (["12", "007"], "int", [12, 7], 0),
    (["12", "", None], "int", [12, None, None], 0),
    ([None, None], "int", [None, None], 0),
    (["1", "3000000000"], "int", [1, None], 1),
    (["-5", "+5"], "decimal(10,2)", [Decimal("-5.00"), Decimal("5.00")], 0),
    ([".35", "5."], "decimal(10,2)", [Decimal("0.35"), Decimal("5.00")], 0),
    (["1.005"], "decimal(10,2)", [Decimal("1.01")], 1),
    (["123456789.5"], "decimal(10,2)", [None], 1),
    (["2024-01-01", "1.2.3", "-"], "decimal(10,2)", [None, None, None], 3),
    (["1e5"], "string", ["1e5"], 0),
    (["1", " 2"], "string", ["1", " 2"], 0),
    (["40", "4x"], "string", ["40", "4x"], 0),
]


@pytest.mark.parametrize("values,expected_type,after,lost", CASES)
def test_inference_case(spark, values, expected_type, after, lost):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    inferred = {r["column_name"]: r for r in infer_types(df).collect()}
    assert set(inferred) == {"x"}
    assert inferred["x"]["inferred_type"] == expected_type
    assert inferred["x"]["n_lost"] == lost
    out = [r["x"] for r in apply_inferred_types(df).orderBy("i").collect()]
    assert out == after


def test_lossless_keeps_text(spark):
    df = spark.createDataFrame([("1.005",), ("2",)], "x string")
    assert apply_inferred_types(df, lossless=True).schema["x"].dataType.simpleString() == "string"
    assert apply_inferred_types(df).schema["x"].dataType.simpleString() == "decimal(10,2)"


def test_typed_columns_left_alone(spark):
    df = spark.createDataFrame([(1.005,)], "x double")
    assert apply_inferred_types(df).schema["x"].dataType.simpleString() == "double"
    assert infer_types(df).count() == 0
