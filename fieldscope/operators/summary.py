"""Numeric summaries: count, mean, sample standard deviation, minimum, maximum.

The statistics follow Spark's aggregates over the values as doubles: NULLs
are skipped, NaN counts and makes mean, stddev and max NaN (min ignores it
unless every value is NaN), no values give count 0 and NULLs, and one value
gives a NULL stddev. ``-0.0`` is reported as ``0.0``.

Columns are unpivoted to ``(position, value)`` and grouped by position, at any
width: the aggregation buffer stays small and the input is read once. The result
is joined to the list of columns, so a column of an empty table has its rows too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldscope.functions.numbers import parse_plain_decimal_text
from fieldscope.operators.roles import field_types, unique_names
from fieldscope.plans.report import (
    COLUMN_NAME,
    COLUMN_VALUE,
    NUMBER,
    STATS_TYPE,
    STATS_VALUE,
    SUMMARY_STATS,
    conform,
    empty_report,
)

def _stat_exprs(x: Column, prefix: str) -> list[Column]:
    return [
        F.count(x).alias(f"{prefix}count"),
        F.avg(x).alias(f"{prefix}mean"),
        F.stddev_samp(x).alias(f"{prefix}stddev"),
        (F.min(x) + F.lit(0.0)).alias(f"{prefix}min"),
        (F.max(x) + F.lit(0.0)).alias(f"{prefix}max"),
    ]


def as_double(col: Column, data_type: T.DataType) -> Column:
    """Numbers as doubles; text is parsed when it is plain decimal text."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return parse_plain_decimal_text(col)
    return col.cast("double")


def column_summary(df: DataFrame, column: str) -> DataFrame:
    """One typed row ``(count bigint, mean, stddev, min, max)`` for one column.

    ``min`` and ``max`` keep the column's type for numbers (text is parsed to
    double first).
    """
    if column not in df.columns:
        raise ValueError(f"unknown column: {column}")
    data_type = field_types(df)[column]
    col = F.col(f"`{column}`")
    x = as_double(col, data_type)
    native = x if isinstance(data_type, (T.StringType, T.FloatType, T.DoubleType)) else col
    zero = F.lit(0.0) if isinstance(data_type, (T.StringType, T.FloatType, T.DoubleType)) else None
    lo, hi = F.min(native), F.max(native)
    if zero is not None:
        lo, hi = lo + zero, hi + zero
    return df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        lo.alias("min"),
        hi.alias("max"),
    )


def _stat_rows(keys: Sequence[Column], name: Column) -> list[Column]:
    stats = [F.struct(F.lit(stat).alias(STATS_TYPE), F.col(stat).cast("double").alias(STATS_VALUE)) for stat in SUMMARY_STATS]
    return [*keys, name.alias(COLUMN_NAME), F.lit(NUMBER).alias(COLUMN_VALUE), F.inline(F.array(*stats))]


def summaries(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Summary report (five rows per column) of exactly the listed columns.

    Numbers are summarised as doubles; text columns are parsed as plain
    decimal numbers first, unparsable text being skipped like NULL. Repeats
    are reported once; an unknown name raises ``ValueError``. ``by`` names
    grouping columns kept in front of the report; only groups with rows are
    reported.
    """
    columns = unique_names(columns)
    unknown = [c for c in list(columns) + list(by) if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s): {unknown}")
    if not columns:
        return empty_report(df.sparkSession, tuple(by))
    types = field_types(df)
    aliases = [f"c{i}" for i in range(len(columns))]
    keys = [F.col(f"`{k}`") for k in by]
    doubles = df.select(*keys, *[as_double(F.col(f"`{c}`"), types[c]).alias(a) for c, a in zip(columns, aliases)])
    grouped = doubles.unpivot(list(by), aliases, "_var", "_x").groupBy(*keys, "_var").agg(*_stat_exprs(F.col("_x"), ""))
    listed = df.sparkSession.createDataFrame(list(zip(aliases, columns)), "_var string, _name string")
    if by:
        named = grouped.join(F.broadcast(listed), "_var")
    else:
        # Both sides have one row per column.
        named = listed.join(F.broadcast(grouped), "_var", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return conform(named.select(*_stat_rows(keys, F.col("_name"))), tuple(by))


def summaries_by_level(df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]) -> DataFrame:
    """Summaries of the listed columns for several groupings at once, subtotals included.

    Each level is a list of grouping columns; an empty one is the whole table. Returns
    ``level`` (its columns joined by commas, or ``all``), the grouping columns of all
    levels (NULL where a level does not use them), ``column_name``, ``count``, ``mean``,
    ``stddev``, ``min`` and ``max``. A NULL key is a group of its own. An empty table
    has no groups and so no rows. Unknown names raise ``ValueError``.

    All levels come from one scan: each task first reduces its rows to one row per
    level and group, so a group that holds most rows is as cheap as any other.
    """
    columns, levels = unique_names(columns), [unique_names(level) for level in levels]
    keys = unique_names(k for level in levels for k in level)
    unknown = [c for c in columns + keys if c not in df.columns]
    if unknown or not columns or not levels:
        raise ValueError(f"unknown column(s): {unknown}" if unknown else "no columns or no levels to summarise")
    types = field_types(df)
    # Own names inside, as a key may also be summarised.
    renamed = df.select(
        *[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)],
        *[as_double(F.col(f"`{c}`"), types[c]).alias(f"c{i}") for i, c in enumerate(columns)],
    )
    sets = [[F.col(f"k{keys.index(k)}") for k in level] for level in levels]
    stats = [e for i in range(len(columns)) for e in _stat_exprs(F.col(f"c{i}"), f"c{i}_")]
    used = [F.grouping(f"k{i}").alias(f"without{i}") for i in range(len(keys))]
    grouped = renamed.groupingSets(sets, *[F.col(f"k{i}") for i in range(len(keys))]).agg(*used, *stats) if keys else renamed.agg(*stats)
    # Which keys a row leaves out tells its level, as a NULL key alone does not.
    level = F.concat_ws(",", *[F.when(F.col(f"without{i}") == 0, F.lit(k)) for i, k in enumerate(keys)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"c{i}_{stat}").alias(stat) for stat in SUMMARY_STATS])
            for i, c in enumerate(columns)
        ]
    )
    return grouped.select(
        F.when(level == "", F.lit("all")).otherwise(level).alias("level"),
        *[F.col(f"k{i}").alias(k) for i, k in enumerate(keys)],
        F.inline(rows),
    )
