"""Values that stand out from the other values of their group.

A value stands out when it lies more than one and a half times the distance between the
quartiles below the first or above the third one. The quartiles are exact, also for a group
that holds most rows: equal values are counted first, the counts are summed in bins of
nearly equal values, and only the bins that hold a quartile are then ordered value by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldscope.operators.roles import field_types, resolve_columns

_FIRST, _THIRD = 1, 3


def _bin(value: Column) -> Column:
    """A number that never falls as the value grows, equal for values within about 0.1 %."""
    # Never NULL, so that joining on it adds no filter and both uses of the counts share one shuffle.
    return F.coalesce(F.signum(value) * F.rint(F.log1p(F.abs(value)) * 1000), F.lit(0.0))


def _holds(quarters: int) -> Column:
    """Whether the smallest value that ``quarters`` quarters of all values do not exceed is in this row."""
    wanted = F.col("total") * quarters
    return ((F.col("upto") - F.col("n")) * 4 < wanted) & (wanted <= F.col("upto") * 4)


def quartiles(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact first and third quartile of ``value``, a double without NULL and NaN, per group of ``keys``.

    A quartile is the smallest value that at least 25 % or 75 % of the group's values do not
    exceed. Keys must not be NULL. Returns the keys, ``first`` and ``third``.
    """
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")).withColumn("bin", _bin(F.col("value")))
    running = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (
        counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
        .select("*", F.sum("n").over(running).alias("upto"), F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
        .where(_holds(_FIRST) | _holds(_THIRD))
        .select(*keys, "bin", (F.col("upto") - F.col("n")).alias("before"), "total")
    )
    within = Window.partitionBy(*keys, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ordered = counts.join(bins, [*keys, "bin"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    return ordered.groupBy(*keys).agg(
        F.max(F.when(_holds(_FIRST), F.col("value"))).alias("first"),
        F.max(F.when(_holds(_THIRD), F.col("value"))).alias("third"),
    )


def group_outliers(df: DataFrame, row_id: str, group: str, columns: Sequence[str]) -> DataFrame:
    """Rows whose numbers stand out from the same group's other rows.

    Rows with the same ``row_id`` are copies and count once. Returns one row per row and
    column: ``row_id``, ``column_name``, ``group``, ``value``, ``lower_fence`` and
    ``upper_fence``, the limits passed. NULL is a group of its own; NULL and NaN values are
    skipped; a value on a limit does not stand out, and nothing does where a quartile is
    infinite. Limits of decimal columns are exact up to 15 digits. Unknown names raise
    ``ValueError``.
    """
    columns = resolve_columns(df, columns)
    types = field_types(df)
    number = [f"c{i}" for i in range(len(columns))]
    rows = (
        df.dropDuplicates([row_id])
        .select(
            F.col(f"`{row_id}`").alias("id"),
            F.col(f"`{group}`").alias("name"),
            *[(F.col(f"`{c}`").cast("double") + F.lit(0.0)).alias(n) for c, n in zip(columns, number)],
        )
        # NULL gets a key of its own, so that groups can be joined by plain equality.
        .withColumn("missing", F.col("name").isNull())
        .withColumn("key", F.coalesce(F.col("name").cast("string"), F.lit("")))
    )
    cells = F.array(*[F.struct(F.lit(i).alias("at"), F.col(n).alias("value")) for i, n in enumerate(number)])
    long = rows.select("key", "missing", F.inline(cells)).where("value IS NOT NULL AND NOT isnan(value)")

    def fences(i: int, column: str) -> Column:
        kind = types[column]
        exact = kind if isinstance(kind, T.DecimalType) else T.DoubleType()
        factor = F.lit(Decimal("1.5") if isinstance(kind, T.DecimalType) else 1.5)
        usable = (F.col("at") == i) & (F.abs("first") < F.lit(float("inf"))) & (F.abs("third") < F.lit(float("inf")))
        first, third = F.col("first").cast(exact), F.col("third").cast(exact)
        reach = (third - first) * factor
        return F.max(F.when(usable, F.struct((first - reach).alias("lower"), (third + reach).alias("upper")))).alias(f"f{i}")

    # One row per group with the limits of all columns.
    limits = quartiles(long, ["key", "missing", "at"]).groupBy("key", "missing").agg(*[fences(i, c) for i, c in enumerate(columns)])

    def judged(i: int, column: str) -> Column:
        value = F.col(number[i])
        exact = value.cast(types[column]) if isinstance(types[column], T.DecimalType) else value
        lower, upper = F.col(f"f{i}.lower"), F.col(f"f{i}.upper")
        return F.struct(
            F.lit(column).alias("column_name"),
            value.alias("value"),
            lower.cast("double").alias("lower_fence"),
            upper.cast("double").alias("upper_fence"),
            (~F.isnan(value) & ((exact < lower) | (exact > upper))).alias("stands_out"),
        )

    found = rows.join(limits, ["key", "missing"]).select("id", "name", F.inline(F.array(*[judged(i, c) for i, c in enumerate(columns)])))
    return found.where("stands_out").select(
        F.col("id").alias(row_id), "column_name", F.col("name").alias(group), "value", "lower_fence", "upper_fence"
    )
