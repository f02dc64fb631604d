"""Column roles and text labels for values.

A profile treats a column as numeric when its type is one of Spark's numeric
types and as categorical otherwise. Categorical values are counted by their
text label, so every type needs one label rule that never merges two distinct
values and never splits one value in two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"

# Types that get the five summary statistics; byte (tinyint) included.
_NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


# Times inside nested values: UTC, with all six places of the fraction.
_JSON_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_numeric(data_type: T.DataType) -> bool:
    """True when a column of this type is summarised rather than tabulated."""
    return isinstance(data_type, _NUMERIC_TYPES)


def role_of(data_type: T.DataType) -> str:
    """The profiling role, ``numeric`` or ``categorical``, of a column type."""
    return NUMERIC if is_numeric(data_type) else CATEGORICAL


def timestamp_label(col: Column) -> Column:
    """UTC wall-clock text of an instant, whatever the session time zone.

    The instant is rebuilt as a zone-less timestamp from its epoch
    microseconds, whose text form is ``YYYY-MM-DD HH:MM:SS`` plus the
    fraction without trailing zeros.
    """
    shifted = F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return shifted.cast("string")


def utc_date(col: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def _holds_map(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.ArrayType):
        return _holds_map(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return any(_holds_map(f.dataType) for f in data_type.fields)
    return isinstance(data_type, T.MapType)


def _with_sorted_maps(col: Column, data_type: T.DataType) -> Column:
    """The value with the entries of its maps, at any depth, in the order of their keys."""
    if not _holds_map(data_type):
        return col
    if isinstance(data_type, T.ArrayType):
        return F.transform(col, lambda x: _with_sorted_maps(x, data_type.elementType))
    if isinstance(data_type, T.StructType):
        fields = [_with_sorted_maps(col.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    # Only keys are compared, as values may be maps, which have no order.
    entries = F.array_sort(F.map_entries(col), lambda a, b: F.when(a["key"] < b["key"], -1).otherwise(1))
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["key"], _with_sorted_maps(e["value"], data_type.valueType)))
    )


def value_label(col: Column, data_type: T.DataType) -> Column:
    """Text label of a value for frequency tables; NULL stays NULL.

    Strings are kept exactly; booleans, dates, zone-less timestamps and
    integers use their SQL text; zoned timestamps are shown in UTC; binary is
    upper-case hex; arrays, structs and maps are compact JSON (map keys
    sorted at every depth, NULL struct fields left out). Floating values are normalised so
    that ``-0.0`` and ``0.0`` share a label.
    """
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return col.cast("string")
    if isinstance(data_type, T.TimestampType):
        return timestamp_label(col)
    if isinstance(data_type, T.BinaryType):
        return F.hex(col)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return (col + F.lit(0.0).cast(data_type)).cast("string")
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(_with_sorted_maps(col, data_type), _JSON_TIMES)
    return col.cast("string")


def distinct_key(col: Column, data_type: T.DataType) -> Column:
    """A value usable for exact distinct counting and hashing.

    Flat values keep their own type (floats normalised for ``-0.0``);
    nested values are replaced by their JSON label so that equal content
    compares equal.
    """
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return col + F.lit(0.0).cast(data_type)
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return value_label(col, data_type)
    return col


def type_name(data_type: T.DataType) -> str:
    """Lower-case SQL type name, such as ``int`` or ``decimal(12,2)``."""
    return data_type.simpleString()
