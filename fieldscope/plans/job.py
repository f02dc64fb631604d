"""The file-to-file profiling job: read a dataset, build one report, save it.

A job has a mode (``-allstats``, ``-freq:all``, ``-freq:count``,
``-freq:percent`` or ``-mean``), a source (Parquet with its own schema, or
delimited text whose field types are inferred), an optional column list
(inline, split on ``;``, or a column-name file) and a sink (Parquet or
delimited text). The target must not exist; the written report is read back
and returned.

A column list means two things on the command line:

* for ``-allstats``, ``-freq:all`` and ``-mean`` it is a subset: each listed
  column keeps its role and columns of the other role are skipped;
* for ``-freq:count`` and ``-freq:percent`` it lists exactly the columns to
  tabulate, whatever their type, and text input is not retyped.

Names match exactly, repeats count once and an unknown name is an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldscope.operators.frequency import frequencies
from fieldscope.operators.roles import resolve_columns, unique_names
from fieldscope.plans.profile import profile, profile_categorical, profile_numeric
from fieldscope.plans.report import FREQUENCY, PERCENTAGE
from fieldscope.sources.delimited import dataset_width, positional_columns, read_lines, split_lines
from fieldscope.sources.sinks import CSV, PARQUET, read_column_list, read_report, write_report

ALLSTATS = "-allstats"
FREQ_ALL = "-freq:all"
FREQ_COUNT = "-freq:count"
FREQ_PERCENT = "-freq:percent"
MEAN = "-mean"
MODES = (ALLSTATS, FREQ_ALL, FREQ_COUNT, FREQ_PERCENT, MEAN)


def split_inline_columns(text: str | None) -> list[str]:
    """Names of an inline list ``a;b;c``; empty entries are skipped."""
    if text is None:
        return []
    return [n for n in text.split(";") if n != ""]


def build_report(df: DataFrame, mode: str, columns: Sequence[str] | None = None, text: bool = False) -> DataFrame:
    """The report a job mode asks for; ``text`` marks untyped delimited input."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    subset = unique_names(columns) if columns else None
    if subset is not None:
        resolve_columns(df, subset)
    if mode == ALLSTATS:
        return profile(df, subset, infer=text)
    if mode == FREQ_ALL:
        return profile_categorical(df, subset, infer=text)
    if mode == MEAN:
        return profile_numeric(df, subset, infer=text)
    stats = (FREQUENCY,) if mode == FREQ_COUNT else (PERCENTAGE,)
    if subset is not None:
        return frequencies(df, subset, stats)
    return profile_categorical(df, None, infer=text, stats=stats)


@dataclass(frozen=True)
class Dataset:
    """A loaded job input: its columns and whether they are untyped text."""

    frame: DataFrame
    text: bool


def text_dataset(lines: DataFrame) -> Dataset:
    """Feed lines of one dataset as string columns ``_1.._n``; ragged lines set aside.

    ``n`` is the field count of the first non-blank line (one number is
    collected to fix the schema).
    """
    split = split_lines(lines)
    width = dataset_width(split)
    spark = lines.sparkSession
    if width is None:
        return Dataset(spark.createDataFrame([], "_1 string"), True)
    return Dataset(positional_columns(split.filter(split.field_count == width), width), True)


def load_dataset(spark: SparkSession, fmt: str, path: str, sep: str = ",") -> Dataset:
    """Read a job input: Parquet keeps its own schema, delimited text is untyped."""
    if fmt == PARQUET:
        return Dataset(spark.read.parquet(path), False)
    if fmt == CSV:
        return text_dataset(read_lines(spark, path, sep))
    raise ValueError(f"unknown dataset format: {fmt}")


def run_profile(
    spark: SparkSession,
    mode: str,
    dataset: Dataset,
    save_path: str,
    save_format: str = PARQUET,
    save_sep: str = ",",
    columns: Sequence[str] | None = None,
    column_file: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Build the report of ``mode`` over ``dataset``, save it, and return it read back.

    ``columns`` is an inline name list; ``column_file`` a path to a
    column-name file (a file with no names is an error). With
    ``single_file=False`` delimited text is written by all tasks in parallel. Everything is
    validated before anything is written.
    """
    if column_file is not None:
        columns = read_column_list(spark, column_file)
    report = build_report(dataset.frame, mode, columns, dataset.text)
    write_report(report, save_path, save_format, save_sep, single_file)
    return read_report(spark, save_path, save_format, save_sep)


def run_command(
    spark: SparkSession,
    mode: str,
    dataset_format: str,
    dataset_path: str,
    save_format: str,
    save_path: str,
    dataset_sep: str = ",",
    save_sep: str = ",",
    columns: str | None = None,
    column_file: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """The command-line form: ``mode [-column a;b | -column:file f] -dataset:... -save:...``."""
    dataset = load_dataset(spark, dataset_format, dataset_path, dataset_sep)
    inline = split_inline_columns(columns) if columns is not None else None
    return run_profile(spark, mode, dataset, save_path, save_format, save_sep, inline, column_file, single_file)

