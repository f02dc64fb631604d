"""Delimited text sources.

Delimited input is read as lines and split with Spark expressions (see
``fieldscope.functions.text``), so the same rules apply whether the lines
come from files on storage or from a table of raw feed lines. Every feed
DataFrame has the shape ``(line_id, file_name, line_no, sep, line)`` where
``line_no`` is any column that orders the lines of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldscope.functions.text import is_blank, split_fields

FEED_COLUMNS = ("line_id", "file_name", "line_no", "sep", "line")


def lines_from_table(table: DataFrame, file_name: str | None = None) -> DataFrame:
    """Feed lines held in a table with columns ``line_id, file_name, line_no, sep, line``.

    ``file_name`` picks one file; the filter is pushed to the scan.
    """
    df = table if file_name is None else table.filter(F.col("file_name") == F.lit(file_name))
    return df.select(*FEED_COLUMNS)


def read_lines(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Lines of the delimited text file(s) under ``path`` as a feed DataFrame.

    Lines end at ``\\n``; a trailing carriage return is removed later by the
    splitter. The order of lines within a file is kept as the pair (start
    offset of the file split, position within the task), since splits of one
    file may run in any task.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("position"),
        ).alias("line_no"),
        F.lit(sep).alias("sep"),
        F.col("value").alias("line"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields: ``(line_id, file_name, line_no, field_count, fields)``."""
    fields = split_fields(F.col("line"), F.col("sep"))
    return (
        lines.filter(~is_blank(F.col("line")))
        .select("line_id", "file_name", "line_no", fields.alias("fields"))
        .select("line_id", "file_name", "line_no", F.size("fields").alias("field_count"), "fields")
    )


def file_widths(split: DataFrame) -> DataFrame:
    """``(file_name, width)``: the field count of each file's first non-blank line."""
    return split.groupBy("file_name").agg(F.min_by("field_count", "line_no").alias("width"))


def regular_lines(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, set_aside)``: lines with and without their file's width.

    The widths table has one row per file; the join is planned by Spark
    (broadcast when its runtime size allows, otherwise a shuffle join whose
    skewed partitions adaptive execution splits).
    """
    widths = file_widths(split)
    joined = split.join(widths, "file_name")
    kept = joined.filter(F.col("field_count") == F.col("width"))
    set_aside = joined.filter(F.col("field_count") != F.col("width")).withColumn(
        "reason", F.concat(F.lit("expected "), F.col("width").cast("string"), F.lit(" fields"))
    )
    return kept, set_aside


def positional_columns(kept: DataFrame, width: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines of one width as string columns ``_1.._width``."""
    return kept.select(*keep, *[F.get("fields", i).alias(f"_{i + 1}") for i in range(width)])


def dataset_width(split: DataFrame) -> int | None:
    """Field count of the first non-blank line of a whole dataset (one small row collected)."""
    row = split.agg(F.min_by("field_count", "line_no").alias("w")).collect()[0]
    return row["w"]


def read_delimited(spark: SparkSession, path: str, sep: str) -> tuple[DataFrame, DataFrame]:
    """A delimited dataset as string columns ``_1.._n`` plus its set-aside lines.

    ``n`` is the field count of the first non-blank line; lines of another
    count are returned separately rather than padded or cut.
    """
    split = split_lines(read_lines(spark, path, sep))
    width = dataset_width(split)
    if width is None:
        return spark.createDataFrame([], T.StructType([])), split.filter(F.lit(False))
    kept = split.filter(F.col("field_count") == width)
    set_aside = split.filter(F.col("field_count") != width)
    return positional_columns(kept, width), set_aside
