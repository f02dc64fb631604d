"""Which text columns of several tables share values.

An index from each distinct value to the columns that hold it is built once, for all
tables together. Two columns overlap where they stand in the same index entry, so no
pair of columns is joined, and a value that most rows hold is still a single entry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RESULT = (
    "table_name string, column_name string, other_table string, other_column string, "
    "distinct_values bigint, shared_values bigint, matched_rows bigint"
)


def column_overlaps(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """How far each text column covers every other one, of the same or another table.

    One row per ordered pair of columns that share a value: ``table_name``,
    ``column_name``, ``other_table``, ``other_column``, ``distinct_values`` of the
    first column, ``shared_values`` (those that the other one holds too) and
    ``matched_rows`` (rows of the first table with such a value). NULLs are left out;
    text compares exactly, by a 128-bit digest, and the empty string is a value.
    """
    names = [(table, f.name) for table, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return spark.createDataFrame([], _RESULT)
    counted = None
    for table, df in tables.items():
        own = [(at, column) for at, (name, column) in enumerate(names) if name == table]
        if not own:
            continue
        cells = F.array(*[F.struct(F.lit(at).alias("at"), F.unhex(F.md5(F.col(f"`{column}`"))).alias("value")) for at, column in own])
        counts = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        counted = counts if counted is None else counted.union(counts)
    # An entry lists each column once at most.
    index = counted.groupBy("value").agg(F.collect_list(F.struct("at", "n")).alias("held"))
    met = index.select("held", F.explode("held").alias("one")).select("one", F.explode("held").alias("other"))
    # A column meets itself in each of its values, which counts them.
    found = met.groupBy(F.col("one.at").alias("at"), F.col("other.at").alias("other")).agg(
        F.count(F.lit(1)).alias("shared_values"), F.sum("one.n").alias("matched_rows")
    )
    sizes = found.where("at = other").select("at", F.col("shared_values").alias("distinct_values"))
    listed = spark.createDataFrame([(at, *name) for at, name in enumerate(names)], "at int, table string, column string")
    # All of these have at most one row per pair of columns.
    return (
        found.where("at <> other")
        .join(F.broadcast(sizes), "at")
        .join(F.broadcast(listed.toDF("at", "table_name", "column_name")), "at")
        .join(F.broadcast(listed.toDF("other", "other_table", "other_column")), "other")
        .select("table_name", "column_name", "other_table", "other_column", "distinct_values", "shared_values", "matched_rows")
    )
