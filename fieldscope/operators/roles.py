"""Choosing columns and splitting them into numeric and categorical roles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldscope.functions.labels import is_numeric, role_of, type_name


def unique_names(names: Iterable[str]) -> list[str]:
    """Names in first-seen order with repeats dropped."""
    seen: dict[str, None] = {}
    for n in names:
        seen.setdefault(n, None)
    return list(seen)


def resolve_columns(df: DataFrame, names: Sequence[str] | None) -> list[str]:
    """Exact-case column names to profile; ``None`` means every column.

    Repeats are reported once. An unknown name raises ``ValueError`` before
    any work starts.
    """
    if names is None:
        return list(df.columns)
    wanted = unique_names(names)
    known = set(df.columns)
    unknown = [n for n in wanted if n not in known]
    if unknown:
        raise ValueError(f"unknown column(s): {unknown}")
    return wanted


def split_roles(df: DataFrame, subset: Sequence[str] | None = None) -> tuple[list[str], list[str]]:
    """``(numeric, categorical)`` column names of ``df``, in table order.

    With a subset, only the named columns are kept (exact names, repeats
    once, unknown names an error).
    """
    chosen = set(resolve_columns(df, subset))
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name not in chosen:
            continue
        (numeric if is_numeric(field.dataType) else categorical).append(field.name)
    return numeric, categorical


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def column_roles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, SQL type name and role.

    Only schemas are read; no data is scanned.
    """
    rows = []
    for table_name, df in tables.items():
        for position, field in enumerate(df.schema.fields, start=1):
            rows.append((table_name, field.name, position, type_name(field.dataType), role_of(field.dataType)))
    schema = "table_name string, column_name string, position int, data_type string, role string"
    return spark.createDataFrame(rows, schema)
