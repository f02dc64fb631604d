"""Whole-table profiles: frequencies of categorical columns, summaries of numeric ones.

``profile`` is the combined report; ``profile_categorical`` and
``profile_numeric`` are its two halves. A subset restricts the columns
(exact names, repeats once, unknown names an error) and each chosen column
keeps its own role. With ``infer=True`` the chosen text columns are first
retyped from their contents. Reports stay lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.operators.frequency import frequencies
from fieldscope.operators.inference import apply_inferred_types
from fieldscope.operators.roles import resolve_columns, split_roles
from fieldscope.operators.summary import summaries
from fieldscope.plans.report import FREQUENCY_STATS, conform, empty_report, union_reports


def _prepare(df: DataFrame, subset: Sequence[str] | None, infer: bool) -> DataFrame:
    if infer:
        chosen = resolve_columns(df, subset)
        df = apply_inferred_types(df.select(*[F.col(f"`{c}`") for c in chosen]))
    return df


def profile_categorical(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    infer: bool = False,
    stats: Sequence[str] = FREQUENCY_STATS,
) -> DataFrame:
    """Frequency report of every categorical column (or of those in ``subset``)."""
    df = _prepare(df, subset, infer)
    _, categorical = split_roles(df, subset)
    return frequencies(df, categorical, stats)


def profile_numeric(df: DataFrame, subset: Sequence[str] | None = None, infer: bool = False) -> DataFrame:
    """Summary report of every numeric column (or of those in ``subset``)."""
    df = _prepare(df, subset, infer)
    numeric, _ = split_roles(df, subset)
    return summaries(df, numeric)


def profile(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    infer: bool = False,
    stats: Sequence[str] = FREQUENCY_STATS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Combined report: frequency rows, then summary rows; one half may be empty.

    ``by`` names grouping columns: each group is profiled on its own (its
    own row count for percentages), the keys lead the report and are not
    profiled themselves.
    """
    df = _prepare(df, subset, infer)
    numeric, categorical = split_roles(df, subset)
    numeric = [c for c in numeric if c not in by]
    categorical = [c for c in categorical if c not in by]
    parts = []
    if categorical:
        parts.append(frequencies(df, categorical, stats, by=by))
    if numeric:
        parts.append(summaries(df, numeric, by=by))
    return union_reports(parts, df.sparkSession, tuple(by))


def profile_deduplicated(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Profile after collapsing repeated rows.

    Rows equal in every column count once. When the table promises that rows
    equal in ``key`` are full copies, pass ``key`` to hash fewer bytes; the
    deduplication is a partial-then-final aggregate, so a large group of
    copies is collapsed map-side.
    """
    deduped = df.dropDuplicates(list(key)) if key else df.dropDuplicates()
    return profile(deduped)


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], tag: str = "table_name") -> DataFrame:
    """One report over several tables, tagged by table name in a first column."""
    parts = [
        conform(profile(df).select(F.lit(name).alias(tag), "*"), (tag,)) for name, df in tables.items()
    ]
    return union_reports(parts, spark, (tag,)) if parts else empty_report(spark, (tag,))
