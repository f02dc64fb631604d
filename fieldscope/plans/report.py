"""The long-format profile report and its fixed schema.

Every report has four columns: the source column name, the value (NULL for
the NULL group, the constant ``Number`` for summary rows), the statistic name
and the statistic as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLUMN_NAME = "Column_Name"
COLUMN_VALUE = "Column_Value"
STATS_TYPE = "Stats_Type"
STATS_VALUE = "Stats_Value"
REPORT_COLUMNS = (COLUMN_NAME, COLUMN_VALUE, STATS_TYPE, STATS_VALUE)

# Statistic names of frequency rows.
FREQUENCY = "Frequency"
PERCENTAGE = "Percentage"
FREQUENCY_STATS = (FREQUENCY, PERCENTAGE)

# Value label and statistic names of summary rows, in report order.
NUMBER = "Number"
SUMMARY_STATS = ("count", "mean", "stddev", "min", "max")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField(COLUMN_NAME, T.StringType()),
        T.StructField(COLUMN_VALUE, T.StringType()),
        T.StructField(STATS_TYPE, T.StringType()),
        T.StructField(STATS_VALUE, T.DoubleType()),
    ]
)


def empty_report(spark: SparkSession, tag_columns: tuple[str, ...] = ()) -> DataFrame:
    """A report with no rows, optionally with leading string tag columns."""
    fields = [T.StructField(c, T.StringType()) for c in tag_columns] + list(REPORT_SCHEMA.fields)
    return spark.createDataFrame([], T.StructType(fields))


def conform(df: DataFrame, tag_columns: tuple[str, ...] = ()) -> DataFrame:
    """Select the report columns (after any tag columns) with their fixed types."""
    return df.select(
        *[F.col(c) for c in tag_columns],
        F.col(COLUMN_NAME).cast("string").alias(COLUMN_NAME),
        F.col(COLUMN_VALUE).cast("string").alias(COLUMN_VALUE),
        F.col(STATS_TYPE).cast("string").alias(STATS_TYPE),
        F.col(STATS_VALUE).cast("double").alias(STATS_VALUE),
    )


def union_reports(parts: list[DataFrame], spark: SparkSession, tag_columns: tuple[str, ...] = ()) -> DataFrame:
    """Stack reports of identical schema; an empty list gives an empty report."""
    parts = [p for p in parts if p is not None]
    if not parts:
        return empty_report(spark, tag_columns)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
