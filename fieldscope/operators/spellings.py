"""Text values that differ only in case, white space or Unicode form.

Frequency tables compare text exactly and so count such values apart. The distinct values
of all columns are counted once and grouped by a common form.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RESULT = "table_name string, column_name string, value string, Frequency bigint, main_value string, total_frequency bigint"


def _composed_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v.lower()), na_action="ignore")


def common_form(value: Column) -> Column:
    """Text in lower case and composed form, with single spaces inside and none at the ends.

    White space is all that Unicode calls so. Spark has no Unicode composition, so text
    beyond ASCII, and only that, passes through Python.
    """
    spaced = F.trim(F.regexp_replace(value, r"\p{IsWhite_Space}+", " "))
    beyond = spaced.rlike(r"[^\x00-\x7F]")
    return F.coalesce(F.pandas_udf(_composed_lower, "string")(F.when(beyond, spaced)), F.lower(spaced))


def spelling_variants(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values that have another spelling in their column, with the spelling to use.

    Looks at the text columns of all tables. Two values are spellings of one another when
    their :func:`common_form` is equal; accents and punctuation matter, and empty and blank
    values are alike. Returns ``table_name``, ``column_name``, ``value``, ``Frequency`` (rows
    holding exactly this value), ``main_value`` (the most frequent spelling, ties to the
    first in code-point order) and ``total_frequency`` of all spellings. NULL is no value.
    """
    counted = None
    for table, df in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not texts:
            continue
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in texts])
        counts = (
            df.select(F.inline(cells)).where("value IS NOT NULL")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("Frequency"))
            .withColumn("table_name", F.lit(table))
        )
        counted = counts if counted is None else counted.union(counts)
    if counted is None:
        return spark.createDataFrame([], _RESULT)
    column = ["table_name", "column_name", "form"]
    formed = counted.withColumn("form", F.unhex(F.md5(common_form(F.col("value")))))
    groups = formed.groupBy(*column).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("Frequency")).alias("rank"), F.col("value"))).alias("main"),
        F.sum("Frequency").alias("total_frequency"),
    )
    several = groups.where("spellings > 1").select(*column, F.col("main.value").alias("main_value"), "total_frequency")
    return formed.join(several, column).select("table_name", "column_name", "value", "Frequency", "main_value", "total_frequency")
