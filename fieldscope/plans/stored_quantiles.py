"""Quartiles of numeric columns from stored sketches, one for each day and column.

A sketch is a small sorted sample with weights that merges with others without losing its
error bound. New days are added to the state without reading old rows again, and quartiles
of a month or of all time come from the state alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.functions.labels import utc_date
from fieldscope.operators.roles import resolve_columns
from fieldscope.plans.incremental import outside_days
from fieldscope.sources.sinks import path_exists, publish

#: Size of the sketches. The rank of a quartile is off by 0.3 % of the values at most, with a chance of 99 %.
SKETCH_SIZE = 1000
_STATE = "day date, column_name string, n bigint, sketch binary, written int"


def _state(spark: SparkSession, state_root: str) -> DataFrame:
    if not path_exists(spark, state_root):
        return spark.createDataFrame([], _STATE)
    return spark.read.schema(_STATE).parquet(state_root)


def store_days(df: DataFrame, instant: str, columns: Sequence[str], state_root: str) -> int:
    """Add the days that the state does not have yet and return their number.

    A row's day is the UTC date of its ``instant``; rows without one are left out. The scan
    skips stored days. New days appear in the state all at once, so after a stop the same call
    stores what is missing. Keep to the same columns for one state.
    """
    spark = df.sparkSession
    columns = resolve_columns(df, columns)
    stored = _state(spark, state_root)
    # One row per calendar day.
    done = [r[0] for r in stored.select(F.unix_date("day")).distinct().collect()]
    fresh = df.where(F.col(f"`{instant}`").isNotNull())
    if done:
        fresh = fresh.where(outside_days(instant, done))

    def number(name: str):
        value = F.col(f"`{name}`").cast("double") + F.lit(0.0)
        return F.when(~F.isnan(value), value)

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), number(c).alias("value")) for c in columns])
    long = fresh.select(utc_date(F.col(f"`{instant}`")).alias("day"), F.inline(cells))
    sketches = long.groupBy("day", "column_name").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    unfinished = f"{state_root}/_unfinished-{uuid.uuid4().hex}"
    sketches.write.parquet(unfinished)
    added = spark.read.schema(_STATE).parquet(unfinished).select("day").distinct().count()
    if added:
        last = stored.agg(F.max("written")).first()[0]
        publish(spark, unfinished, f"{state_root}/written={0 if last is None else last + 1}")
    return added


def stored_quartiles(spark: SparkSession, state_root: str) -> DataFrame:
    """Quartiles of every column for all time (``all``) and for each month (``YYYY-MM``), from the state alone.

    Returns ``period``, ``column_name``, ``count`` (exact, without NULL and NaN), ``p25``, ``p50``
    and ``p75``, each a value of the column in that period, or NULL if there is none.
    """
    periods = F.explode(F.array(F.lit("all"), F.date_format("day", "yyyy-MM")))
    merged = (
        _state(spark, state_root)
        .select(periods.alias("period"), "column_name", "n", F.when(F.col("n") > 0, F.col("sketch")).alias("sketch"))
        .groupBy("period", "column_name")
        .agg(F.sum("n").alias("count"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    known = F.when(F.col("count") > 0, F.col("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double(known, F.lit(share)).alias(f"p{int(100 * share)}") for share in (0.25, 0.5, 0.75)]
    return merged.select("period", "column_name", "count", *quartiles)
