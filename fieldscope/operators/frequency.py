"""Frequency tables: the count and percentage of every value of a column.

NULL is a value of its own and every row counts in the denominator. Values
are compared exactly (no trimming, case folding or Unicode normalisation).

Plan for many columns at once: label every column as text, unpivot to
``(position, value)``, count by both (partial counts are combined map-side,
so a value held by a third of all rows costs one row per task), then attach
the per-column total (the sum of that column's counts, one row per column,
so its broadcast is bounded by the column count) and reshape to the report.
The input is scanned once whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.labels import value_label
from fieldscope.functions.numbers import percent_decimal, percent_double
from fieldscope.operators.roles import field_types, unique_names
from fieldscope.plans.report import (
    COLUMN_NAME,
    COLUMN_VALUE,
    FREQUENCY,
    FREQUENCY_STATS,
    PERCENTAGE,
    STATS_TYPE,
    STATS_VALUE,
    conform,
    empty_report,
)


def check_stats(stats: Sequence[str]) -> tuple[str, ...]:
    """Validated frequency statistics, in report order."""
    stats = tuple(unique_names(stats))
    if not stats:
        raise ValueError("no statistics requested")
    unknown = [s for s in stats if s not in FREQUENCY_STATS]
    if unknown:
        raise ValueError(f"unknown statistic(s): {unknown}; expected {FREQUENCY_STATS}")
    return tuple(s for s in FREQUENCY_STATS if s in stats)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of one column, keeping the column's own type.

    Output: ``(<column>, Frequency bigint)``; NULL is one group.
    """
    if column not in df.columns:
        raise ValueError(f"unknown column: {column}")
    return df.groupBy(F.col(f"`{column}`")).agg(F.count(F.lit(1)).alias(FREQUENCY))


def value_percentages(df: DataFrame, column: str) -> DataFrame:
    """Rows and percent of all rows per distinct value of one column.

    Output: ``(<column>, Frequency bigint, Percentage decimal(10,2))``. The
    denominator is summed from the group counts, so the table is read once.
    """
    # Own names inside, as the column may itself be called Frequency.
    counts = value_counts(df, column).toDF("_value", "_n")
    total = counts.agg(F.sum("_n")).scalar()
    return counts.withColumn("_total", total).select(
        F.col("_value").alias(column),
        F.col("_n").alias(FREQUENCY),
        percent_decimal(F.col("_n"), F.col("_total")).alias(PERCENTAGE),
    )


def labelled_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, _pos int, _value string)``: one row per input row and listed column.

    Columns are aliased by position first, so any column name works.
    """
    types = field_types(df)
    aliases = [f"c{i}" for i in range(len(columns))]
    keys = [F.col(f"`{k}`") for k in by]
    labelled = df.select(*keys, *[value_label(F.col(f"`{c}`"), types[c]).alias(a) for c, a in zip(columns, aliases)])
    long = labelled.unpivot(list(by), aliases, "_var", "_value")
    return long.select(*keys, F.substring("_var", 2, 10).cast("int").alias("_pos"), "_value")


def counts_by_position(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, _pos, _value, _n, _total)``: the count of each label and of its column.

    Without grouping keys the totals have one row per column and are
    broadcast. With keys a column's total is the number of rows of the group,
    counted from the keys alone, and Spark picks the join from the runtime size.
    """
    keys = list(by)
    counts = labelled_long(df, columns, by).groupBy(*keys, "_pos", "_value").agg(F.count(F.lit(1)).alias("_n"))
    if not keys:
        totals = counts.groupBy("_pos").agg(F.sum("_n").alias("_total"))
        return counts.join(F.broadcast(totals), "_pos")
    totals = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("_total"))
    # NULL is a group of its own, so group keys are matched null-safely.
    cond = [F.col(f"c.`{k}`").eqNullSafe(F.col(f"t.`{k}`")) for k in keys]
    joined = counts.alias("c").join(totals.alias("t"), cond, "left")
    return joined.select(*[F.col(f"c.`{k}`") for k in keys], "c._pos", "c._value", "c._n", "t._total")


def name_of_position(columns: Sequence[str]):
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_pos") + 1)


def frequencies(
    df: DataFrame,
    columns: Sequence[str],
    stats: Sequence[str] = FREQUENCY_STATS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Frequency report of exactly the listed columns, whatever their types.

    Names are matched exactly and repeats are reported once; an unknown name
    or statistic raises ``ValueError``. ``stats`` picks ``Frequency`` and/or
    ``Percentage`` rows. ``by`` names grouping columns kept in front of the
    report; percentages are then of each group's rows.
    """
    stats = check_stats(stats)
    columns = unique_names(columns)
    unknown = [c for c in list(columns) + list(by) if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s): {unknown}")
    if not columns:
        return empty_report(df.sparkSession, tuple(by))
    counted = counts_by_position(df, columns, by)
    value_of = {
        FREQUENCY: F.col("_n").cast("double"),
        PERCENTAGE: percent_double(F.col("_n"), F.col("_total")),
    }
    rows = F.array(
        *[F.struct(F.lit(s).alias(STATS_TYPE), value_of[s].alias(STATS_VALUE)) for s in stats]
    )
    out = counted.select(
        *[F.col(f"`{k}`") for k in by],
        name_of_position(columns).alias(COLUMN_NAME),
        F.col("_value").alias(COLUMN_VALUE),
        F.inline(rows),
    )
    return conform(out, tuple(by))
