"""Pearson correlation of every pair of numeric columns, in one pass.

Each task reduces its rows to one block matrix per statistic: for every pair of
columns the number of rows that have both values, both means, both sums of squared
deviations and the sum of products. Blocks merge with the parallel-variance formula,
so the shuffle carries one short row per task and pair, however many rows there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.operators.roles import resolve_columns

# The functions below travel with the job: executors need not have this package installed.
register_pickle_by_value(sys.modules[__name__])

#: A spread below this share of the values' squares may be rounding, so the values themselves are compared.
_NEARLY_CONSTANT = 1e-6


def _block(x: np.ndarray) -> dict[str, np.ndarray]:
    """Pairwise statistics of a batch; entry ``[i, j]`` is about column i over the rows that also have column j."""
    known, endless = ~np.isnan(x), np.isinf(x)
    finite = known & ~endless
    centre = np.where(finite, x, 0).sum(axis=0) / np.maximum(finite.sum(axis=0), 1)
    apart = np.where(finite, x - centre, 0)
    both = known.astype(np.float64)
    n = both.T @ both
    total, squares = apart.T @ both, (apart * apart).T @ both
    mean = total / np.maximum(n, 1)
    spread = np.maximum(squares - total * mean, 0)
    # Bounds that differ show that a column varies; exact ones are only needed where it may be constant.
    low, high = np.full(n.shape, -np.inf), np.full(n.shape, np.inf)
    for i, j in np.argwhere(spread <= _NEARLY_CONSTANT * (squares + n * centre[:, None] ** 2)):
        values = x[known[:, i] & known[:, j], i]
        low[i, j], high[i, j] = (values.min(), values.max()) if len(values) else (np.inf, -np.inf)
    return {
        "n": n,
        "mean": mean + centre[:, None],
        "spread": spread,
        "product": apart.T @ apart - total * mean.T,
        "endless": endless.astype(np.float64).T @ both,
        "low": low,
        "high": high,
    }


def _merge(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n = a["n"] + b["n"]
    shift, weight = b["mean"] - a["mean"], b["n"] / np.maximum(n, 1)
    return {
        "n": n,
        "mean": a["mean"] + shift * weight,
        "spread": a["spread"] + b["spread"] + shift * shift * a["n"] * weight,
        "product": a["product"] + b["product"] + shift * shift.T * a["n"] * weight,
        "endless": a["endless"] + b["endless"],
        "low": np.minimum(a["low"], b["low"]),
        "high": np.maximum(a["high"], b["high"]),
    }


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per pair of columns with the statistics of all rows of a task."""
    merged = None
    for batch in batches:
        block = _block(batch.to_numpy(np.float64, na_value=np.nan))
        merged = block if merged is None else _merge(merged, block)
    if merged is not None:
        i, j = np.triu_indices(len(merged["n"]), 1)
        sides = {f"{name}_{side}": merged[name][at] for name in ("mean", "spread", "endless", "low", "high") for side, at in ((1, (i, j)), (2, (j, i)))}
        yield pd.DataFrame({"i": i, "j": j, "n": merged["n"][i, j], "product": merged["product"][i, j], **sides})


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlation of every unordered pair of the listed numeric columns.

    Returns ``column_1``, ``column_2`` (in the order listed), ``pairs`` (rows with a
    number in both) and ``correlation``. NULL and NaN leave a row out of the pairs
    that need the value. The correlation is NULL with fewer than two such rows or
    where a column has only one value in them, and otherwise NaN where one is
    infinite. Every pair has its row, also in an empty table. Repeated names count
    once; an unknown name raises ``ValueError``.
    """
    columns = resolve_columns(df, columns)
    listed = df.sparkSession.createDataFrame(
        [(i, j, columns[i], columns[j]) for i, j in combinations(range(len(columns)), 2)],
        "i int, j int, column_1 string, column_2 string",
    )
    sides = [f"{name}_{side} double" for name in ("mean", "spread", "endless", "low", "high") for side in (1, 2)]
    numbers = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    blocks = numbers.mapInPandas(_reduce, f"i int, j int, n double, product double, {', '.join(sides)}").where("n > 0")
    pair = Window.partitionBy("i", "j")

    def shift(side: int):
        return F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.sum("n").over(pair)

    moved = blocks.withColumns({"shift_1": shift(1), "shift_2": shift(2)})
    merged = moved.groupBy("i", "j").agg(
        F.sum("n").cast("bigint").alias("pairs"),
        F.sum(F.col("spread_1") + F.col("n") * F.col("shift_1") * F.col("shift_1")).alias("spread_1"),
        F.sum(F.col("spread_2") + F.col("n") * F.col("shift_2") * F.col("shift_2")).alias("spread_2"),
        F.sum(F.col("product") + F.col("n") * F.col("shift_1") * F.col("shift_2")).alias("product"),
        F.sum(F.col("endless_1") + F.col("endless_2")).alias("endless"),
        ((F.min("low_1") == F.max("high_1")) | (F.min("low_2") == F.max("high_2"))).alias("constant"),
    )
    ratio = F.try_divide("product", F.sqrt("spread_1") * F.sqrt("spread_2"))
    value = (
        F.when((F.col("pairs") < 2) | F.col("constant"), F.lit(None))
        .when(F.col("endless") > 0, F.lit(float("nan")))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    )
    found = merged.select("i", "j", "pairs", value.alias("correlation"))
    # Both sides have at most one row per pair of columns.
    return listed.join(found, ["i", "j"], "left").select(
        "column_1", "column_2", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"), "correlation"
    )
