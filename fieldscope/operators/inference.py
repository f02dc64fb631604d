"""Type inference for text columns: string, ``decimal(10,2)`` or ``int``.

The rule looks at characters over all non-NULL values of a column:

1. some value holds a character other than a digit, ``.``, ``+`` or ``-``: string;
2. otherwise some value holds a non-digit: ``decimal(10,2)``;
3. otherwise (also when every value is NULL): ``int``.

It is a character test, not a number parser: ISO dates become decimal and
all NULL after the cast. ``n_lost`` counts the non-empty values the cast
turns NULL or rounds; ``lossless=True`` keeps such columns as text.

All flags and loss counts of all columns come from one aggregate, so the
input is read once for inference whatever its width; only that one row
(bounded by the column count) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldscope.functions.numbers import (
    INFERRED_DECIMAL,
    INFERRED_INT,
    INFERRED_STRING,
    NON_DIGIT_CHAR,
    NON_NUMERIC_CHAR,
    lost_as_decimal,
    lost_as_int,
)


def type_flags(value: Column) -> list[Column]:
    """Aggregates ``(has_text, has_non_digit, lost_decimal, lost_int)`` of a text column."""
    return [
        F.coalesce(F.bool_or(value.rlike(NON_NUMERIC_CHAR)), F.lit(False)),
        F.coalesce(F.bool_or(value.rlike(NON_DIGIT_CHAR)), F.lit(False)),
        F.count_if(lost_as_decimal(value)),
        F.count_if(lost_as_int(value)),
    ]


def decide(has_text: Column, has_non_digit: Column) -> Column:
    """The inferred type name from the two character flags."""
    return (
        F.when(has_text, F.lit(INFERRED_STRING))
        .when(has_non_digit, F.lit(INFERRED_DECIMAL))
        .otherwise(F.lit(INFERRED_INT))
    )


def lost_for(inferred: Column, lost_decimal: Column, lost_int: Column) -> Column:
    return (
        F.when(inferred == INFERRED_DECIMAL, lost_decimal)
        .when(inferred == INFERRED_INT, lost_int)
        .otherwise(F.lit(0))
        .cast("long")
    )


def retype(value: Column, inferred: str | Column) -> Column:
    """Cast text to an inferred type name; unparsable values become NULL."""
    if isinstance(inferred, str):
        return value if inferred == INFERRED_STRING else value.try_cast(inferred)
    raise TypeError("retype takes a type name")


def _text_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    names = list(df.columns) if columns is None else list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in names if isinstance(types[c], (T.StringType, T.VarcharType, T.CharType))]


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows ``(column_name, inferred_type, n_lost)`` for each text column.

    Columns that are not text are already typed and are left out.
    """
    spark = df.sparkSession
    names = _text_columns(df, columns)
    if not names:
        return spark.createDataFrame([], "column_name string, inferred_type string, n_lost bigint")
    exprs = []
    for i, c in enumerate(names):
        flags = type_flags(F.col(f"`{c}`"))
        exprs += [f.alias(f"f{i}_{k}") for k, f in enumerate(flags)]
    one_row = df.agg(*exprs)
    rows = []
    for i, c in enumerate(names):
        inferred = decide(F.col(f"f{i}_0"), F.col(f"f{i}_1"))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                inferred.alias("inferred_type"),
                lost_for(inferred, F.col(f"f{i}_2"), F.col(f"f{i}_3")).alias("n_lost"),
            )
        )
    return one_row.select(F.inline(F.array(*rows)))


def inferred_schema(df: DataFrame, lossless: bool = False, columns: Sequence[str] | None = None) -> dict[str, str]:
    """``{column: type name}`` for the text columns, from one small collected row."""
    decided = {}
    for r in infer_types(df, columns).collect():
        keep_text = lossless and r["n_lost"] > 0
        decided[r["column_name"]] = INFERRED_STRING if keep_text else r["inferred_type"]
    return decided


def apply_inferred_types(df: DataFrame, lossless: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` with its text columns cast to their inferred types, names and order kept."""
    decided = inferred_schema(df, lossless, columns)
    return df.select(
        *[
            retype(F.col(f"`{c}`"), decided[c]).alias(c) if c in decided else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
