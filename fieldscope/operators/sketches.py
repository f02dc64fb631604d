"""Estimates that avoid an exact count of every value: distinct counts,
frequent values, quartiles and sampled profiles.

Each reads the table once or twice with small, bounded aggregation state,
which keeps them cheap on very wide and very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.functions.labels import distinct_key, value_label
from fieldscope.operators.frequency import labelled_long, name_of_position
from fieldscope.operators.roles import field_types, resolve_columns, split_roles
from fieldscope.plans.profile import profile
from fieldscope.plans.report import FREQUENCY, STATS_TYPE, STATS_VALUE, conform

# 2 ** 14 values are counted exactly; beyond, the error is below one percent.
_SKETCH_SIZE = 14


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, approx_distinct double)``: distinct non-NULL values per column.

    Every value is reduced to a 64-bit hash of its content (nested values
    through their JSON label, ``-0.0`` as ``0.0``, NaN as one value) and the
    columns are unpivoted, so one theta sketch per column is built in a single
    grouped pass whose buffers stay small whatever the table's width. Up to
    about 16,000 distinct values are counted exactly.
    """
    columns = resolve_columns(df, columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, approx_distinct double")
    types = field_types(df)
    aliases = [f"c{i}" for i in range(len(columns))]
    hashed = df.select(
        *[
            F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(distinct_key(F.col(f"`{c}`"), types[c]))).alias(a)
            for c, a in zip(columns, aliases)
        ]
    )
    long = hashed.unpivot([], aliases, "_var", "_h").select(
        F.substring("_var", 2, 10).cast("int").alias("_pos"), "_h"
    )
    sketched = long.groupBy("_pos").agg(F.theta_sketch_estimate(F.theta_sketch_agg("_h", _SKETCH_SIZE)).alias("_n"))
    listed = spark.createDataFrame(list(enumerate(columns)), "_pos int, column_name string")
    return listed.join(F.broadcast(sketched), "_pos", "left").select(
        "column_name", F.coalesce(F.col("_n").cast("double"), F.lit(0.0)).alias("approx_distinct")
    )


def approx_top_values(df: DataFrame, min_share: float = 1.0, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, approx_share)``: frequent values of categorical columns.

    Candidates come from Spark's frequent-items sketch at half the wanted
    share (no value at or above the support is missed; at most
    ``2 / support`` candidates per column reach the driver). One more pass
    counts only the candidates and the NULL group, plus a remainder per
    column that gives the row count, so shares are exact for every reported
    value. Values with a share of at least ``min_share`` percent are
    returned, labelled as in the profile report.
    """
    if columns is None:
        _, columns = split_roles(df)
    columns = resolve_columns(df, columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, value string, approx_share double")
    types = field_types(df)
    aliases = [f"c{i}" for i in range(len(columns))]
    labelled = df.select(*[value_label(F.col(f"`{c}`"), types[c]).alias(a) for c, a in zip(columns, aliases)])
    support = min_share / 200.0
    items = labelled.freqItems(aliases, support).collect()[0]
    candidates = [(i, v) for i, a in enumerate(aliases) for v in (items[f"{a}_freqItems"] or []) if v is not None]
    cand = spark.createDataFrame(candidates, "_pos int, _cand string").withColumn("_hit", F.lit(True))
    long = labelled_long(df, columns)
    # The candidate list is bounded by 2 / support per column.
    marked = long.join(F.broadcast(cand), (long._pos == cand._pos) & (long._value == cand._cand), "left").select(
        long._pos, long._value, F.coalesce(cand._hit, F.lit(False)).alias("_hit")
    )
    bucket = F.when(F.col("_hit") | F.col("_value").isNull(), F.col("_value"))
    kind = F.when(F.col("_hit"), F.lit("value")).when(F.col("_value").isNull(), F.lit("null")).otherwise(F.lit("other"))
    counted = marked.groupBy("_pos", kind.alias("_kind"), bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    totals = counted.groupBy("_pos").agg(F.sum("_n").alias("_total"))
    share = F.col("_n") * F.lit(100.0) / F.col("_total")
    out = (
        counted.filter(F.col("_kind") != "other")
        .join(F.broadcast(totals), "_pos")
        .filter(share >= F.lit(min_share))
        .select(name_of_position(columns).alias("column_name"), F.col("_bucket").alias("value"), share.alias("approx_share"))
    )
    return out


def approx_quantiles(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """``(column_name, p25, p50, p75)`` of numeric columns over non-NULL, non-NaN values.

    One pass of Spark's approximate percentile (rank error about
    ``1 / accuracy`` of the count). Infinity is an ordinary largest value;
    a column without values gives NULLs.
    """
    if columns is None:
        columns, _ = split_roles(df)
    columns = resolve_columns(df, columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, p25 double, p50 double, p75 double")
    aliases = [f"c{i}" for i in range(len(columns))]
    x = df.select(*[F.col(f"`{c}`").cast("double").alias(a) for c, a in zip(columns, aliases)])
    long = x.unpivot([], aliases, "_var", "_x").filter(~F.isnan("_x"))
    q = long.groupBy("_var").agg(F.percentile_approx("_x", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    names = F.create_map(*[v for c, a in zip(columns, aliases) for v in (F.lit(a), F.lit(c))])
    found = q.select(names[F.col("_var")].alias("column_name"), F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    every = spark.createDataFrame([(c,) for c in columns], "column_name string")
    # One row per numeric column, so both sides are bounded by the column count.
    return every.join(F.broadcast(found), "column_name", "left")


def sampled_profile(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Combined profile estimated from a Bernoulli row sample, scaled to the table.

    Frequencies and counts are divided by ``fraction``; percentages, means,
    deviations and extremes are those of the sample. Every row is equally
    likely to be drawn, so hot values are sampled in proportion.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    report = profile(sample)
    scaled = F.when(
        F.col(STATS_TYPE).isin(FREQUENCY, "count"), F.col(STATS_VALUE) / F.lit(fraction)
    ).otherwise(F.col(STATS_VALUE))
    return conform(report.withColumn(STATS_VALUE, scaled))

