"""Two columns at a time: joint frequencies, and how strongly values go together.

All pairs of columns are counted in one aggregation over one scan. Only combinations
that occur are counted; shares and the chi-square statistic follow from these and from
the counts of each column alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.labels import value_label
from fieldscope.functions.numbers import percent_double
from fieldscope.operators.roles import field_types, resolve_columns
from fieldscope.sources.sinks import materialize

#: Share of rows whose value occurs once, above which these values are counted together.
_MANY_SINGLE = 0.1


def cross_frequencies(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Two-way frequency table of each listed pair of columns, whatever their types.

    Returns ``Row_Name``, ``Column_Name``, ``Row_Value``, ``Column_Value`` (labels as
    in frequency tables), ``Frequency`` and three shares in percent, with two places:
    ``Percentage`` of all rows, ``Row_Percentage`` of the rows with that row value and
    ``Column_Percentage`` of those with that column value. NULL is a value. Repeated
    pairs count once; no pair or an unknown name raises ``ValueError``.
    """
    pairs = list(dict.fromkeys(map(tuple, pairs)))
    if not pairs:
        raise ValueError("no pairs of columns to tabulate")
    resolve_columns(df, [name for pair in pairs for name in pair])
    types = field_types(df)

    def label(name: str) -> Column:
        return value_label(F.col(f"`{name}`"), types[name])

    cells = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), label(row).alias("row"), label(column).alias("column"))
            for i, (row, column) in enumerate(pairs)
        ]
    )
    joint = df.select(F.inline(cells)).groupBy("pair", "row", "column").agg(F.count(F.lit(1)).alias("n"))
    rows = joint.groupBy("pair", "row").agg(F.sum("n").alias("n_row"))
    columns = joint.groupBy("pair", "column").agg(F.sum("n").alias("n_column"))
    totals = joint.groupBy("pair").agg(F.sum("n").alias("n_all"))

    def same(side: str, value: str) -> Column:
        return (F.col("joint.pair") == F.col(f"{side}.pair")) & F.col(f"joint.{value}").eqNullSafe(F.col(f"{side}.{value}"))

    # One total per pair of columns, so that broadcast is bounded; Spark picks the other joins by size.
    joined = (
        joint.alias("joint")
        .join(rows.alias("rows"), same("rows", "row"))
        .join(columns.alias("columns"), same("columns", "column"))
        .join(F.broadcast(totals).alias("totals"), F.col("joint.pair") == F.col("totals.pair"))
    )

    def name(side: int) -> Column:
        return F.element_at(F.array(*[F.lit(pair[side]) for pair in pairs]), F.col("joint.pair") + 1)

    n = F.col("joint.n")
    return joined.select(
        name(0).alias("Row_Name"),
        name(1).alias("Column_Name"),
        F.col("joint.row").alias("Row_Value"),
        F.col("joint.column").alias("Column_Value"),
        n.alias("Frequency"),
        percent_double(n, F.col("n_all")).alias("Percentage"),
        percent_double(n, F.col("n_row")).alias("Row_Percentage"),
        percent_double(n, F.col("n_column")).alias("Column_Percentage"),
    )


def _singles_together(hashes: DataFrame, repeated: DataFrame, columns: Sequence[int]) -> DataFrame:
    """The hashes with NULL for every value of these columns (``c0``, ``c1``, ...) that is not among the repeated ones."""
    for j in columns:
        known = repeated.where(F.col("j") == j).select(F.col("b").alias(f"c{j}"), F.lit(True).alias("_repeated"))
        joined = hashes.join(known, f"c{j}", "left")
        hashes = joined.withColumn(f"c{j}", F.when(F.col("_repeated"), F.col(f"c{j}"))).drop("_repeated")
    return hashes


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chi-square and Cramér's V of every unordered pair of the listed columns.

    Returns ``column_1``, ``column_2`` (in the order listed), ``degrees``,
    ``chi_square`` and ``cramers_v``. All rows count and NULL is a value. Where a
    column has a single value or the table is empty, ``degrees`` is 0 and the other
    two are NULL. No name or an unknown one raises ``ValueError``.

    An empty cell adds its expected count to the statistic and those of all cells add up
    to the number of rows, so chi-square is ``n * (sum of n_cell² / (n_row * n_column) - 1)``
    over the cells that occur. Values are told apart by 64-bit hashes of their labels.

    A value that occurs once has a single cell of one row in every pair. In columns with many such values,
    as times or identifiers, they are counted together, so that these columns do not make a cell of every row.
    """
    columns = resolve_columns(df, columns)
    if not columns:
        raise ValueError("no columns to compare")
    spark, types = df.sparkSession, field_types(df)
    places = range(len(columns))
    hashes = df.select(*[F.xxhash64(value_label(F.col(f"`{c}`"), types[c])).alias(f"c{i}") for i, c in enumerate(columns)])
    own = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"c{j}").alias("b")) for j in places])
    own = hashes.select(F.inline(own)).groupBy("j", "b").agg(F.count(F.lit(1)).alias("n_b"))
    repeated = materialize(own.where("n_b > 1"))
    rows = df.count()
    # One row per column.
    sizes = {r["j"]: r for r in repeated.groupBy("j").agg(F.count(F.lit(1)).alias("values"), F.sum("n_b").alias("rows")).collect()}
    single = [rows - sizes[j]["rows"] if j in sizes else rows for j in places]
    values = [single[j] + (sizes[j]["values"] if j in sizes else 0) for j in places]
    hashes = _singles_together(hashes, repeated, [j for j in places if single[j] > _MANY_SINGLE * rows])
    pairs = list(combinations(places, 2))
    listed = spark.createDataFrame(
        [(i, j, columns[i], columns[j], values[i], values[j]) for i, j in pairs],
        "i int, j int, column_1 string, column_2 string, r bigint, c bigint",
    )
    if not pairs:
        return listed.selectExpr("column_1", "column_2", "0L AS degrees", "0D AS chi_square", "0D AS cramers_v")
    cells = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"c{i}").alias("a"), F.col(f"c{j}").alias("b")) for i, j in pairs]
    )
    counts = hashes.select(F.inline(cells)).groupBy("i", "j", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    # NULL stands for all values that occur once: n cells of one row each.
    n, alone = F.col("n"), F.col("a").isNull() | F.col("b").isNull()
    by_row = (
        counts.join(repeated, ["j", "b"], "left")
        .groupBy("i", "j", "a")
        .agg(F.sum("n").alias("n_a"), F.sum(F.when(alone, n).otherwise(n * n) / F.coalesce("n_b", F.lit(1))).alias("part"))
    )
    shares = by_row.groupBy("i", "j").agg(F.sum(F.col("part") / F.when(F.col("a").isNull(), 1).otherwise(F.col("n_a"))).alias("share"))
    # From here on there is one row per pair of columns.
    joined = listed.join(shares, ["i", "j"], "left")
    varied = (F.col("r") > 1) & (F.col("c") > 1)
    chi_square = F.greatest(rows * (F.col("share") - 1), F.lit(0.0))
    return joined.select(
        "column_1",
        "column_2",
        F.when(varied, (F.col("r") - 1) * (F.col("c") - 1)).otherwise(F.lit(0)).cast("bigint").alias("degrees"),
        F.when(varied, chi_square).alias("chi_square"),
        F.when(varied, F.sqrt(chi_square / (rows * (F.least("r", "c") - 1)))).alias("cramers_v"),
    )
