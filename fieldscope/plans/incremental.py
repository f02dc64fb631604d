"""Mergeable profile state: profile data in batches without rescanning old ones.

A batch of rows is reduced to three small partial states, each keyed by the
batch:

* ``values``: ``(batch, _pos, _value, n)``, the label counts of every
  categorical column;
* ``moments``: ``(batch, _pos, cnt, mean, m2, lo, hi)`` per numeric column,
  where ``m2`` is the sum of squared deviations from the batch mean;
* ``rows``: ``(batch, rows)``, written last, so a batch counts as merged only
  once all of its state is stored.

Each merge writes one folder per state, ``written=0``, ``written=1`` and so on,
however many batches it holds. Of a batch that was stored more than once, the
latest state counts, and a merge that stopped half-way is overwritten by the
next one.

The report merges all batches: label counts add up; counts, means and squared
deviations combine with the parallel-variance formula; minima and maxima
combine with Spark's own ``min``/``max`` (NaN is largest, so a NaN maximum
and a minimum ignoring NaN carry over exactly). The result equals the
profile over all rows in any batch order, up to floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldscope.functions.labels import utc_date
from fieldscope.functions.numbers import percent_double
from fieldscope.operators.frequency import labelled_long
from fieldscope.operators.roles import field_types, split_roles
from fieldscope.operators.summary import as_double
from fieldscope.plans.profile import profile
from fieldscope.plans.report import (
    COLUMN_NAME,
    COLUMN_VALUE,
    FREQUENCY,
    FREQUENCY_STATS,
    NUMBER,
    PERCENTAGE,
    REPORT_SCHEMA,
    STATS_TYPE,
    STATS_VALUE,
    SUMMARY_STATS,
    conform,
    empty_report,
)
from fieldscope.sources.sinks import path_exists

BATCH = "batch"
VALUES = "values"
MOMENTS = "moments"
ROWS = "rows"
#: Number of the merge that stored a state.
WRITTEN = "written"
_SCHEMAS = {
    VALUES: "batch string, _pos int, _value string, n bigint, written int",
    MOMENTS: "batch string, _pos int, cnt bigint, mean double, m2 double, lo double, hi double, written int",
    ROWS: "batch string, rows bigint, written int",
}
_KEY = "_batch_key"
#: Batch of the rows whose key is NULL.
NO_KEY = "__NULL__"
_DAY_MICROS = 86_400_000_000


def _read_state(spark: SparkSession, state_root: str, kind: str) -> DataFrame:
    """Stored state of one kind; no rows before the first batch."""
    path = f"{state_root}/{kind}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _SCHEMAS[kind])
    return spark.read.schema(_SCHEMAS[kind]).parquet(path)


def _write_state(df: DataFrame, path: str) -> None:
    # Written by the tasks of the aggregation, which share out even a single large column by its values.
    df.write.mode("overwrite").parquet(path)


def batch_states(
    df: DataFrame, batch: Column, numeric: Sequence[str], categorical: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(values, moments, rows)`` partial states of ``df`` grouped by the ``batch`` expression.

    One grouped aggregate per state; a batch holding a third of all rows is
    reduced map-side like any other group.
    """
    keyed = df.withColumn(_KEY, F.coalesce(batch.cast("string"), F.lit(NO_KEY)))
    types = field_types(df)
    values = None
    if categorical:
        values = labelled_long(keyed, categorical, [_KEY]).groupBy(F.col(_KEY).alias(BATCH), "_pos", "_value").agg(
            F.count(F.lit(1)).alias("n")
        )
    moments = None
    if numeric:
        aliases = [f"c{i}" for i in range(len(numeric))]
        doubles = keyed.select(_KEY, *[as_double(F.col(f"`{c}`"), types[c]).alias(a) for c, a in zip(numeric, aliases)])
        long = doubles.unpivot([_KEY], aliases, "_var", "_x").select(
            F.col(_KEY).alias(BATCH), F.substring("_var", 2, 10).cast("int").alias("_pos"), "_x"
        )
        x = F.col("_x")
        moments = long.groupBy(BATCH, "_pos").agg(
            F.count(x).alias("cnt"),
            F.avg(x).alias("mean"),
            (F.var_pop(x) * F.count(x)).alias("m2"),
            F.min(x).alias("lo"),
            F.max(x).alias("hi"),
        )
    rows = keyed.groupBy(F.col(_KEY).alias(BATCH)).agg(F.count(F.lit(1)).alias("rows"))
    return values, moments, rows


def _store(
    values: DataFrame | None, moments: DataFrame | None, rows: DataFrame, state_root: str, written: int
) -> DataFrame:
    """Store the states of one merge, row counts last, and return the stored row counts."""
    spark = rows.sparkSession
    if moments is not None:
        _write_state(moments, f"{state_root}/{MOMENTS}/{WRITTEN}={written}")
    if values is not None:
        _write_state(values, f"{state_root}/{VALUES}/{WRITTEN}={written}")
        # Every row has one label in the first column, so the input need not be read again.
        first = _read_state(spark, state_root, VALUES).where((F.col(WRITTEN) == written) & (F.col("_pos") == 0))
        rows = first.groupBy(BATCH).agg(F.sum("n").alias("rows"))
    _write_state(rows, f"{state_root}/{ROWS}/{WRITTEN}={written}")
    return _read_state(spark, state_root, ROWS).where(F.col(WRITTEN) == written)


def _next_writing(spark: SparkSession, state_root: str) -> int:
    last = _read_state(spark, state_root, ROWS).agg(F.max(WRITTEN)).first()[0]
    return 0 if last is None else last + 1


def merge_batches(
    df: DataFrame,
    batch: Column,
    state_root: str,
    subset: Sequence[str] | None = None,
) -> list[str]:
    """Store the state of every batch of ``df`` not merged yet; returns the new batch keys.

    All new batches are reduced in one job per state, however many there are.
    """
    spark = df.sparkSession
    numeric, categorical = split_roles(df, subset)
    keyed = df.withColumn(_KEY, F.coalesce(batch.cast("string"), F.lit(NO_KEY)))
    written = _next_writing(spark, state_root)
    if written:
        done = _read_state(spark, state_root, ROWS).select(F.col(BATCH).alias(_KEY)).distinct()
        keyed = keyed.join(done, _KEY, "left_anti")
    stored = _store(*batch_states(keyed, F.col(_KEY), numeric, categorical), state_root, written)
    return [r[BATCH] for r in stored.select(BATCH).collect()]


def outside_days(instant: str, days: Sequence[int]) -> Column:
    """Condition: the timestamp column is NULL or on none of these UTC days (counted from 1970-01-01).

    Neighbouring days are one range, and ranges reach the file scan, which then
    skips the row groups of these days.
    """
    known = set(days)
    starts = sorted(d for d in known if d - 1 not in known)
    ends = sorted(d + 1 for d in known if d + 1 not in known)
    at = F.col(f"`{instant}`")

    def midnight(day: int) -> Column:
        return F.timestamp_micros(F.lit(day * _DAY_MICROS))

    keep = at.isNull() | (at < midnight(starts[0])) | (at >= midnight(ends[-1]))
    for end, start in zip(ends, starts[1:]):
        keep |= (at >= midnight(end)) & (at < midnight(start))
    return keep


def merge_days(df: DataFrame, instant: str, state_root: str) -> list[str]:
    """``merge_batches`` by the UTC day of a timestamp column, without reading merged days again."""
    stored = _read_state(df.sparkSession, state_root, ROWS).where(F.col(BATCH) != NO_KEY)
    done = [r[0] for r in stored.select(F.unix_date(F.col(BATCH).cast("date"))).distinct().collect()]
    fresh = df.where(outside_days(instant, done)) if done else df
    return merge_batches(fresh, utc_date(F.col(f"`{instant}`")), state_root)


def store_batch(
    df: DataFrame,
    key: str,
    state_root: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    written: int | None = None,
    onto: int | None = None,
) -> None:
    """Store (or replace) the state of one batch.

    ``written`` names an earlier writing to overwrite, and ``onto`` one whose
    state is added to this batch.
    """
    values, moments, rows = batch_states(df, F.lit(key), numeric, categorical)
    if onto is not None:

        def with_earlier(new: DataFrame, kind: str) -> DataFrame:
            earlier = _read_state(df.sparkSession, state_root, kind).where(F.col(WRITTEN) == onto)
            return new.unionByName(earlier.drop(WRITTEN).withColumn(BATCH, F.lit(key)))

        if values is not None:
            values = with_earlier(values, VALUES).groupBy(BATCH, "_pos", "_value").agg(F.sum("n").alias("n"))
        if moments is not None:
            moments = _merged_moments(with_earlier(moments, MOMENTS)).withColumn(BATCH, F.lit(key))
        rows = with_earlier(rows, ROWS).groupBy(BATCH).agg(F.sum("rows").alias("rows"))
    if written is None:
        written = _next_writing(df.sparkSession, state_root)
    _store(values, moments, rows, state_root, written)


def _merged_moments(moments: DataFrame) -> DataFrame:
    """``(_pos, cnt, mean, m2, lo, hi)`` of all batches together."""
    first = moments.groupBy("_pos").agg(
        F.sum("cnt").alias("cnt"),
        F.try_divide(F.sum(F.col("cnt") * F.col("mean")), F.sum("cnt")).alias("mean"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    apart = F.col("cnt") * F.pow(F.col("mean") - F.col("all_mean"), 2)
    spread = (
        moments.join(first.select("_pos", F.col("mean").alias("all_mean")), "_pos")
        .groupBy("_pos")
        .agg(F.sum(F.col("m2") + apart).alias("m2"))
    )
    return first.join(spread, "_pos").select("_pos", "cnt", "mean", "m2", "lo", "hi")


def report_from_state(
    spark: SparkSession,
    state_root: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    stats: Sequence[str] = FREQUENCY_STATS,
    largest: bool = False,
) -> DataFrame:
    """The profile report of all stored batches, merged, or of the one with most rows (``largest``).

    Only batches with a stored row count take part, so a batch whose state is
    half written is ignored until it is stored again.
    """
    complete = _read_state(spark, state_root, ROWS)
    if largest:
        # A stored state has one row per value already.
        last = complete.orderBy(F.desc("rows")).first()
        one = (F.col(BATCH) == last[BATCH]) & (F.col(WRITTEN) == last[WRITTEN]) if last else F.lit(False)
    else:
        complete = complete.groupBy(BATCH).agg(F.max(WRITTEN).alias(WRITTEN))

    def stored(kind: str) -> DataFrame:
        states = _read_state(spark, state_root, kind)
        return states.where(one) if largest else states.join(complete, [BATCH, WRITTEN], "left_semi")

    parts = []
    if categorical:
        counts = stored(VALUES).withColumnRenamed("n", "_n")
        if not largest:
            counts = counts.groupBy("_pos", "_value").agg(F.sum("_n").alias("_n"))
        totals = counts.groupBy("_pos").agg(F.sum("_n").alias("_total"))
        names = F.element_at(F.array(*[F.lit(c) for c in categorical]), F.col("_pos") + 1)
        value_of = {FREQUENCY: F.col("_n").cast("double"), PERCENTAGE: percent_double(F.col("_n"), F.col("_total"))}
        rows_expr = F.array(*[F.struct(F.lit(s).alias(STATS_TYPE), value_of[s].alias(STATS_VALUE)) for s in stats])
        # One total per column: the broadcast is bounded by the column count.
        parts.append(
            counts.join(F.broadcast(totals), "_pos").select(
                names.alias(COLUMN_NAME), F.col("_value").alias(COLUMN_VALUE), F.inline(rows_expr)
            )
        )
    if numeric:
        # Every column has its rows, also before the first value.
        listed = spark.createDataFrame(list(enumerate(numeric)), "_pos int, _name string")
        merged = listed.join(_merged_moments(stored(MOMENTS)), "_pos", "left")
        names = F.col("_name")
        value_of = {
            "count": F.coalesce(F.col("cnt"), F.lit(0)).cast("double"),
            "mean": F.col("mean"),
            "stddev": F.when(F.col("cnt") >= 2, F.sqrt(F.col("m2") / (F.col("cnt") - 1))),
            "min": F.col("lo") + F.lit(0.0),
            "max": F.col("hi") + F.lit(0.0),
        }
        rows_expr = F.array(*[F.struct(F.lit(s).alias(STATS_TYPE), value_of[s].alias(STATS_VALUE)) for s in SUMMARY_STATS])
        parts.append(merged.select(names.alias(COLUMN_NAME), F.lit(NUMBER).alias(COLUMN_VALUE), F.inline(rows_expr)))
    if not parts:
        return empty_report(spark)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out)


def incremental_profile(df: DataFrame, batch: Column, state_root: str) -> DataFrame:
    """Merge any new batches of ``df`` into the stored state and return the full report."""
    numeric, categorical = split_roles(df)
    merge_batches(df, batch, state_root)
    return report_from_state(df.sparkSession, state_root, numeric, categorical)


def incremental_daily_profile(df: DataFrame, instant: str, state_root: str) -> DataFrame:
    """``incremental_profile`` by the UTC day of a timestamp column; the scan skips days already merged."""
    numeric, categorical = split_roles(df)
    merge_days(df, instant, state_root)
    return report_from_state(df.sparkSession, state_root, numeric, categorical)


def upsert_daily_profiles(df: DataFrame, day: str, table_path: str) -> DataFrame:
    """Profile each ``day`` group of ``df`` and store it, replacing those days' rows.

    The stored table is partitioned by day and written with dynamic
    partition overwrite: a rerun of a day replaces its rows, other days stay
    as they are. Returns the stored table.
    """
    report = profile(df, by=[day])
    # Cluster by day: few files per day folder; a busy day is split over several tasks.
    report = report.hint("rebalance", F.col(f"`{day}`"))
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(table_path)
    # Declared types: read from folder names, text such as 007 would come back as a number.
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField(day, field_types(df)[day])])
    stored = df.sparkSession.read.schema(schema).parquet(table_path)
    return stored.select(F.col(f"`{day}`"), *REPORT_SCHEMA.names)


def profile_drift(stored: DataFrame, day: str) -> DataFrame:
    """Compare every stored daily profile with that of the latest earlier day.

    ``stored`` is the table of ``upsert_daily_profiles``. Returns one row per day
    and report row of either day: ``day``, ``previous_on``, the report row's
    name, value and statistic, ``status`` (``new``, ``vanished`` or ``kept``),
    ``previous_value`` and ``value``. The first day and the NULL day have no rows.
    """
    on = F.col(f"`{day}`")
    # One row per calendar day, so a single ordered window holds them all.
    calendar = Window.orderBy("_day")
    days = stored.where(on.isNotNull()).select(on.alias("_day")).distinct()
    days = days.select("_day", F.lag("_day").over(calendar).alias("_before"), F.lead("_day").over(calendar).alias("_after"))
    # Every report row counts for its own day and for the day after it. Rows are dealt out before they are doubled.
    sides = F.array(
        F.struct(F.col("_day").alias("_on"), F.col("_before").alias("previous_on"), F.lit(True).alias("_current")),
        F.struct(F.col("_after").alias("_on"), F.col("_day").alias("previous_on"), F.lit(False).alias("_current")),
    )
    report = [COLUMN_NAME, COLUMN_VALUE, STATS_TYPE]
    dealt = stored.join(F.broadcast(days), on == F.col("_day")).repartition(*report)
    rows = dealt.select(*report, STATS_VALUE, F.inline(sides))
    current = F.col("_current")
    compared = (
        rows.where("_on IS NOT NULL AND previous_on IS NOT NULL")
        .groupBy("_on", "previous_on", *report)
        .agg(
            F.bool_or(current).alias("_here"),
            F.bool_or(~current).alias("_there"),
            F.max(F.when(~current, F.col(STATS_VALUE))).alias("previous_value"),
            F.max(F.when(current, F.col(STATS_VALUE))).alias("value"),
        )
    )
    status = F.when(~F.col("_there"), "new").when(~F.col("_here"), "vanished").otherwise("kept")
    return compared.select(F.col("_on").alias(day), "previous_on", *report, status.alias("status"), "previous_value", "value")
