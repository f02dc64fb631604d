"""Screening newly received rows against everything received before.

Each month is compared with all earlier months: text that was never seen and numbers beyond
all earlier ones are listed, and the rows that hold them are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.functions.labels import utc_date
from fieldscope.operators.roles import resolve_columns
from fieldscope.sources.sinks import PARQUET, write_report

UNSEEN, LOW, HIGH = "unseen", "low", "high"


def _cells(columns: Sequence[str], kind: str) -> Column:
    """One row per column, its value as ``kind``."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(kind).alias("value")) for c in columns]
    return F.inline(F.array(*cells).cast(f"array<struct<column_name: string, value: {kind}>>"))


def screen_by_month(df: DataFrame, row_id: str, received: str, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """List what is new or out of range in each month, compared with all earlier months.

    ``df`` has one row per ``row_id``; a row's month is the UTC month of ``received``, and rows
    without one are not screened. Returns one row per row and flagged column: ``row_id``,
    ``column_name``, ``received_month`` (``YYYY-MM``), ``problem`` and ``broken_limit``. A text is
    ``unseen`` when no earlier month holds exactly it. A number is ``low`` below the smallest
    and ``high`` above the largest earlier one, which is the limit broken. NULL and NaN are
    never flagged and set no limit. The first month flags nothing. Unknown names raise
    ``ValueError``.
    """
    texts, numbers = resolve_columns(df, texts), resolve_columns(df, numbers)
    dated = df.where(F.col(f"`{received}`").isNotNull())
    key = [F.col(f"`{row_id}`").alias("id"), F.substring(utc_date(F.col(f"`{received}`")).cast("string"), 1, 7).alias("month")]
    text_cells = dated.select(*key, _cells(texts, "string")).where("value IS NOT NULL")
    seen = text_cells.groupBy("column_name", "value").agg(F.min("month").alias("month"))
    start = dated.select(key[1]).agg(F.min("month").alias("start"))
    # Values of the first month are never new, so few values are left to look for.
    later = seen.join(F.broadcast(start), F.col("month") > F.col("start")).drop("start")
    unseen = text_cells.join(later, ["column_name", "value", "month"], "left_semi").select(
        "id", "column_name", "month", F.lit(UNSEEN).alias("problem"), F.lit(None).cast("double").alias("broken_limit")
    )

    number_cells = dated.select(*key, _cells(numbers, "double")).where("value IS NOT NULL AND NOT isnan(value)")
    before = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    limits = (
        number_cells.groupBy("column_name", "month").agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .select("column_name", "month", F.min("least").over(before).alias("least"), F.max("most").over(before).alias("most"))
    )
    # One row per column and calendar month.
    judged = number_cells.join(F.broadcast(limits), ["column_name", "month"])
    low, high = F.col("value") < F.col("least"), F.col("value") > F.col("most")
    beyond = judged.where(low | high).select(
        "id",
        "column_name",
        "month",
        F.when(low, LOW).otherwise(HIGH).alias("problem"),
        (F.when(low, F.col("least")).otherwise(F.col("most")) + F.lit(0.0)).alias("broken_limit"),
    )
    return unseen.union(beyond).withColumnsRenamed({"id": row_id, "month": "received_month"})


def screen_into(
    df: DataFrame, row_id: str, received: str, texts: Sequence[str], numbers: Sequence[str], root: str
) -> DataFrame:
    """Screen a table and write three new Parquet tables under ``root``.

    ``problems`` is the list that :func:`screen_by_month` gives, ``quarantine`` holds the rows
    it names and ``accepted`` all others. Rows with the same ``row_id`` are copies and are
    screened and written once. Returns ``problems``. An existing table is an error.
    """
    spark = df.sparkSession
    once = df.dropDuplicates([row_id])
    write_report(screen_by_month(once, row_id, received, texts, numbers), f"{root}/problems", PARQUET)
    problems = spark.read.parquet(f"{root}/problems")
    flagged = problems.select(row_id).distinct()
    write_report(once.join(flagged, row_id, "left_semi"), f"{root}/quarantine", PARQUET)
    write_report(once.join(flagged, row_id, "left_anti"), f"{root}/accepted", PARQUET)
    return problems
