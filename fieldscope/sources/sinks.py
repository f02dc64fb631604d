"""Report sinks (Parquet and delimited text), column-name files and scratch folders."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.plans.report import REPORT_SCHEMA

PARQUET = "parquet"
CSV = "csv"
_NO_TEXT = "\u0000\u0001\u0000"
#: Lets Spark delete a query's shuffle files when it ends; a DataFrame follows what was set when it was made.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting = threading.Lock()


def _needs_quotes(text: Column, sep: str) -> Column:
    specials = "[" + "".join("\\" + ch for ch in sorted(set(sep))) + '"\\r\\n]'
    # White space includes Unicode spaces such as the no-break space.
    return (text == F.lit("")) | text.rlike(specials) | text.rlike(r"^[\s\p{Z}]|[\s\p{Z}]$")


def delimited_line(df: DataFrame, sep: str) -> Column:
    """One text line per row: fields joined by ``sep``, NULL as an empty field.

    A value is wrapped in double quotes (inner quotes doubled) when it is
    empty, holds the delimiter, a quote or a line break, or starts or ends
    with white space, so that every value reads back exactly.
    """
    fields = []
    for c in df.columns:
        text = F.col(f"`{c}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(F.when(_needs_quotes(text, sep), quoted).otherwise(text), F.lit("")))
    return F.concat_ws(sep, *fields)


def write_report(
    report: DataFrame,
    path: str,
    fmt: str = PARQUET,
    sep: str = ",",
    single_file: bool = True,
) -> None:
    """Save a report; an existing target is an error and is left untouched.

    Parquet is written by all tasks in parallel. Delimited text is UTF-8 with
    no header, written as one part file by default (``single_file``): all
    aggregation still runs in parallel and only the final rows meet in one
    writing task; pass ``single_file=False`` for one part per task.
    """
    if fmt == PARQUET:
        report.write.mode("errorifexists").parquet(path)
    elif fmt == CSV:
        lines = report.select(delimited_line(report, sep).alias("value"))
        if single_file:
            lines = lines.repartition(1)
        lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
    else:
        raise ValueError(f"unknown format: {fmt}")


def write_reports_by_key(report: DataFrame, path: str, key: str, sep: str = "|") -> None:
    """Save a tagged report as one delimited text report per ``key`` value.

    Each value gets its own folder ``<path>/<key>=<value>/``. Rows are clustered
    by the key before writing, so small reports are one file; a large one is
    written by several tasks. The target must not exist.
    """
    body = report.drop(key)
    lines = report.select(F.col(f"`{key}`"), delimited_line(body, sep).alias("value"))
    lines.hint("rebalance", F.col(f"`{key}`")).write.mode("errorifexists").partitionBy(key).option("lineSep", "\n").text(path)


def read_report(spark: SparkSession, path: str, fmt: str = PARQUET, sep: str = ",", schema=REPORT_SCHEMA) -> DataFrame:
    """Read a saved report back with the rules it was written with."""
    if fmt == PARQUET:
        return spark.read.parquet(path)
    if fmt == CSV:
        return (
            spark.read.schema(schema)
            .options(
                sep=sep,
                # Else the first line break in the file decides, which may be inside a value.
                lineSep="\n",
                header="false",
                quote='"',
                escape='"',
                # An unquoted empty field is NULL and a quoted one the empty
                # string; a sentinel that no text equals keeps the reader from
                # mapping both to NULL.
                nullValue=_NO_TEXT,
                ignoreLeadingWhiteSpace="false",
                ignoreTrailingWhiteSpace="false",
                multiLine="true",
                mode="FAILFAST",
                encoding="UTF-8",
            )
            .csv(path)
        )
    raise ValueError(f"unknown format: {fmt}")


def column_names_from_text(text: str | None) -> list[str]:
    """Names from a column-name file's content: one per line, trailing CR dropped, blanks skipped."""
    if text is None:
        return []
    names = []
    for line in text.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line != "":
            names.append(line)
    return names


def read_column_list(spark: SparkSession, path: str) -> list[str]:
    """Column names from a column-name file read through Spark; no names is an error."""
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", "\r$", "").alias("name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"),
    )
    names = [r["name"] for r in rows.filter(F.col("name") != "").orderBy("start", "position").collect()]
    if not names:
        raise ValueError(f"no column names in {path}")
    return names


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which all executors share.

    A session that runs in one process may go without: it gets a new local
    folder. On a cluster, where executors would not see each other's files, a
    missing setting is an error.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base and not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldscope-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the session's checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the checkpoint folder and cut its lineage.

    Used where one aggregated result feeds many branches of a plan, so it is
    computed once and survives the loss of executors. The shuffle files behind it
    are of no more use then and go at once, not when the driver next collects garbage.
    """
    conf = df.sparkSession.conf
    checkpoint_dir(df.sparkSession)
    with _setting:
        before = conf.get(_DROP_SHUFFLES, None)
        conf.set(_DROP_SHUFFLES, "true")
        try:
            once = df.select("*")
        finally:
            conf.unset(_DROP_SHUFFLES) if before is None else conf.set(_DROP_SHUFFLES, before)
    return once.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark would write it to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Move a finished folder to its target in one step, so that the target is never half-written.

    ``written`` is a folder of this run on the same file system. An existing
    target is an error and stays as it is.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"PATH_ALREADY_EXISTS: {target}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if not files.rename(path(written), path(target)):
        raise OSError(f"cannot move {written} to {target}")
