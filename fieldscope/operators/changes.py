"""What changed from one submission of a record to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.operators.roles import resolve_columns


def changed_values(df: DataFrame, record: Sequence[Column], submitted: str, row_id: str, columns: Sequence[str]) -> DataFrame:
    """Compare each submission with the one just before it, column by column.

    Rows that are equal in the expressions ``record`` are submissions of the same record,
    in the order of ``submitted``, ties by ``row_id``; rows where one of them is NULL are left
    out. Returns one row per submission and numeric column whose value differs: ``row_id``,
    ``column_name``, ``previous_id``, ``previous_value`` and ``value`` as doubles. NULL equals
    NULL, NaN equals NaN and ``-0.0`` equals ``0.0``. Unknown names raise ``ValueError``.
    """
    columns = resolve_columns(df, columns)
    keys = [f"k{i}" for i in range(len(record))]
    values = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    rows = df.select(
        *[k.alias(name) for k, name in zip(record, keys)],
        F.col(f"`{submitted}`").alias("at"),
        F.struct(F.col(f"`{row_id}`").alias("id"), values.alias("values")).alias("row"),
    ).dropna(subset=keys)
    order = Window.partitionBy(*keys).orderBy("at", "row.id")
    pairs = rows.select("row", F.lag("row").over(order).alias("old")).where("old IS NOT NULL")

    def compared(i: int, column: str) -> Column:
        old, new = F.col(f"old.values.c{i}"), F.col(f"row.values.c{i}")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col("old.id").alias("previous_id"),
            old.cast("double").alias("previous_value"),
            new.cast("double").alias("value"),
            (~old.eqNullSafe(new)).alias("differs"),
        )

    found = pairs.select(F.col("row.id").alias(row_id), F.inline(F.array(*[compared(i, c) for i, c in enumerate(columns)])))
    return found.where("differs").drop("differs")
