"""Quick looks at a table: one row per column, and the top values of a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.functions.labels import role_of
from fieldscope.functions.numbers import percent_double
from fieldscope.operators.frequency import counts_by_position, labelled_long, name_of_position
from fieldscope.operators.roles import field_types, resolve_columns, split_roles
from fieldscope.plans.report import COLUMN_NAME, COLUMN_VALUE, FREQUENCY, PERCENTAGE


def column_overview(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, role, null_count, distinct_values, top_value, top_count)``.

    Every column is labelled and counted by ``(column, label)`` in one
    partially aggregated pass; NULL counts, exact distinct counts and the
    most frequent label (ties to the first label in code-point order, NULL
    never a top value) then come from one more small aggregate per column.
    ``top_value`` and ``top_count`` are NULL for numeric columns.
    """
    columns = resolve_columns(df, columns)
    spark = df.sparkSession
    types = field_types(df)
    schema = "column_name string, role string, null_count bigint, distinct_values bigint, top_value string, top_count bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    counts = labelled_long(df, columns).groupBy("_pos", "_value").agg(F.count(F.lit(1)).alias("_n"))
    present = F.col("_value").isNotNull()
    # Smallest (-count, label) is the largest count, ties to the smallest label.
    best = F.min(F.when(present, F.struct((-F.col("_n")).alias("neg"), F.col("_value").alias("label"))))
    per_column = counts.groupBy("_pos").agg(
        F.sum(F.when(~present, F.col("_n")).otherwise(F.lit(0))).alias("null_count"),
        F.count(F.when(present, F.lit(1))).alias("distinct_values"),
        best.alias("_best"),
    )
    meta = spark.createDataFrame(
        [(i, c, role_of(types[c])) for i, c in enumerate(columns)], "_pos int, column_name string, role string"
    )
    categorical = F.col("role") == F.lit("categorical")
    # One row per column on both sides of the join.
    return meta.join(F.broadcast(per_column), "_pos", "left").select(
        "column_name",
        "role",
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.when(categorical, F.col("_best.label")).alias("top_value"),
        F.when(categorical, -F.col("_best.neg")).cast("long").alias("top_count"),
    )


def top_values(df: DataFrame, k: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """``(Column_Name, rank, Column_Value, Frequency, Percentage)``: the ``k`` most
    frequent values of each categorical column (or of the listed columns).

    Values are labelled and counted as in the frequency report; ties go to
    the label first in code-point order, NULL last. The ranking window is
    limited per group (Spark plans a partial top-``k`` before the shuffle),
    so a column with a huge number of values never meets in one task, and
    the percentage comes from the same count and column total.
    """
    if columns is None:
        _, columns = split_roles(df)
    columns = resolve_columns(df, columns)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "Column_Name string, rank int, Column_Value string, Frequency bigint, Percentage double"
        )
    counted = counts_by_position(df, columns)
    order = Window.partitionBy("_pos").orderBy(F.desc("_n"), F.asc_nulls_last("_value"))
    top = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.select(
        name_of_position(columns).alias(COLUMN_NAME),
        F.col("rank").cast("int").alias("rank"),
        F.col("_value").alias(COLUMN_VALUE),
        F.col("_n").cast("long").alias(FREQUENCY),
        percent_double(F.col("_n"), F.col("_total")).alias(PERCENTAGE),
    )
