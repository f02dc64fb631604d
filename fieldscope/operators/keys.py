"""Which columns, alone or together, identify a row.

Sets of one, two and three columns are tried in turn, without those that hold a key already.
Two rows that agree in a set refute it, so a bounded sample of rows refutes nearly
all sets at once. Those it doesn't are tested on all rows. Rows that agree in a set also
agree in each of its columns, so a set with a column that seldom repeats a value is tested on the rows that do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.labels import distinct_key
from fieldscope.sources.sinks import materialize

# The functions below travel with the job: executors need not have this package installed.
register_pickle_by_value(sys.modules[__name__])

#: Rows that sets of columns are first tested on.
SAMPLE_ROWS = 20_000
#: Sets tested on all rows in one job.
_TESTED = 100
_KEYS = "table_name string, key_columns string, null_rows bigint"


def _unrefuted(spark: SparkSession, sets: Sequence[tuple[int, ...]], sample: np.ndarray) -> list[tuple[int, ...]]:
    """The sets of columns in which no two rows of the sample agree."""
    factors = np.random.default_rng(9).integers(2**62, size=sample.shape[1], dtype=np.int64) * 2 + 1

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixed = sample * factors
        for batch in batches:
            if not len(batch):
                continue
            for rows in (300, 3000, len(mixed)):
                part = mixed[:rows]
                unique = [len(np.unique(part[:, own].sum(axis=1))) == len(part) for own in batch["columns"]]
                batch = batch[np.array(unique, bool)]
            if len(batch):
                yield batch

    listed = spark.createDataFrame([(list(s),) for s in sets], "columns array<int>")
    spread = listed.repartition(min(len(sets), 4 * spark.sparkContext.defaultParallelism))
    return sorted(tuple(r["columns"]) for r in spread.mapInPandas(test, "columns array<int>").collect())


def _unique(rows: DataFrame, sets: Sequence[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of columns in which no two of all rows agree."""
    found = []
    for at in range(0, len(sets), _TESTED):
        tested = sets[at : at + _TESTED]
        cells = [F.struct(F.lit(i).alias("set"), F.xxhash64(*[F.get("codes", c) for c in own]).alias("value")) for i, own in enumerate(tested)]
        counts = rows.select(F.inline(F.array(*cells))).groupBy("set", "value").agg(F.count(F.lit(1)).alias("n"))
        refuted = {r["set"] for r in counts.where("n > 1").select("set").distinct().collect()}
        found += [own for i, own in enumerate(tested) if i not in refuted]
    return found


def _agreeing(rows: DataFrame, column: int) -> DataFrame:
    """The codes of the rows that agree with another one in a column."""
    coded = rows.select("codes", F.get("codes", F.lit(column)).alias("value"))
    repeated = coded.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(coded.join(repeated, "value", "left_semi").select("codes"))


def _first(rows: DataFrame, n: int, columns: int) -> np.ndarray:
    """The codes of up to ``n`` rows."""
    codes = rows.select("codes").limit(n).toPandas()["codes"]
    return np.stack(codes.to_numpy()) if len(codes) else np.zeros((0, columns), np.int64)


def _null_rows(rows: DataFrame, keys: Sequence[tuple[int, ...]]) -> DataFrame:
    """``key`` (its place in the list) and the number of rows with a NULL in one of its columns."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                missing = np.stack(batch["missing"].to_numpy()).astype(bool)
                yield pd.DataFrame({"key": range(len(keys)), "n": [int(missing[:, own].any(axis=1).sum()) for own in map(list, keys)]})

    return rows.select("missing").mapInPandas(count, "key int, n bigint").groupBy("key").agg(F.sum("n").alias("null_rows"))


def minimal_keys(df: DataFrame, largest: int = 3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every set of up to ``largest`` columns that identifies a row and holds no smaller such set.

    Returns ``key_columns`` (names in table order, joined by ``;``) and ``null_rows``, the rows with a
    NULL in one of them. Rows that are equal in every column count as one. Values compare exactly, by 64-bit
    hashes; NULL equals NULL, NaN equals NaN and -0.0 equals 0.0. Of a table without rows or with a single one,
    every column is a key.
    """
    spark, fields = df.sparkSession, df.schema.fields
    codes = F.array(*[F.xxhash64(distinct_key(F.col(f"`{f.name}`"), f.dataType)) for f in fields])
    missing = F.array(*[F.col(f"`{f.name}`").isNull() for f in fields])
    rows = materialize(df.select(codes.alias("codes"), missing.alias("missing")).distinct())
    sample = _first(rows, sample_rows, len(fields))
    distinct = [len(np.unique(sample[:, c])) for c in range(len(fields))]
    agreeing: dict[int, tuple[DataFrame, np.ndarray]] = {}

    def unique(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        """Those of the sets, not refuted by the sample, in which no two of all rows agree."""
        found = []
        by_column: dict[int | None, list[tuple[int, ...]]] = {}
        for own in sets:
            column = max(own, key=distinct.__getitem__)
            by_column.setdefault(column if len(own) > 1 and 2 * distinct[column] > len(sample) else None, []).append(own)
        for column, own_sets in by_column.items():
            if column is None:
                found += _unique(rows, own_sets)
                continue
            if column not in agreeing:
                among = _agreeing(rows, column)
                agreeing[column] = among, _first(among, sample_rows, len(fields))
            among, first = agreeing[column]
            left = _unrefuted(spark, own_sets, first)
            found += left if len(first) < sample_rows else _unique(among, left)
        return found

    keys: list[tuple[int, ...]] = []
    for size in range(1, largest + 1):
        known = set(keys)
        sets = [
            own for own in combinations(range(len(fields)), size) if not any(part in known for n in range(1, size) for part in combinations(own, n))
        ]
        if sets:
            left = _unrefuted(spark, sets, sample)
            keys += left if len(sample) < sample_rows else unique(left)
    names = [(i, ";".join(fields[c].name for c in key)) for i, key in enumerate(keys)]
    listed = spark.createDataFrame(names, "key int, key_columns string")
    if not keys:
        return listed.selectExpr("key_columns", "0L AS null_rows")
    return listed.join(_null_rows(rows, keys), "key", "left").select("key_columns", F.coalesce("null_rows", F.lit(0)).alias("null_rows"))


def keys_of_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``minimal_keys`` of several tables, with each one's name as ``table_name``."""
    found = spark.createDataFrame([], _KEYS)
    for name, df in tables.items():
        found = found.union(minimal_keys(df).select(F.lit(name), "key_columns", "null_rows"))
    return found
