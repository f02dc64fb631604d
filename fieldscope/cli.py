"""Command line for the profiling job, for ``spark-submit``.

Usage::

    spark-submit fieldscope/cli.py MODE [-column "a;b" | -column:file PATH]
        -dataset:parquet PATH | -dataset:csv SEP PATH
        -save:parquet PATH | -save:csv SEP PATH

``MODE`` is one of ``-allstats``, ``-freq:all``, ``-freq:count``,
``-freq:percent`` or ``-mean``. The arguments are read into a plain
description of the job; all work runs on Spark (see ``fieldscope.plans.job``).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from fieldscope.plans.job import MODES, run_command


@dataclass
class JobArguments:
    mode: str | None = None
    dataset_format: str | None = None
    dataset_sep: str = ","
    dataset_path: str | None = None
    save_format: str | None = None
    save_sep: str = ","
    save_path: str | None = None
    columns: str | None = None
    column_file: str | None = None
    single_file: bool = True


def parse_arguments(argv: list[str]) -> JobArguments:
    """Read job arguments; raises ``ValueError`` for a missing or repeated part."""
    args = JobArguments()
    it = iter(argv)
    for token in it:
        if token in MODES:
            if args.mode is not None:
                raise ValueError("more than one mode given")
            args.mode = token
        elif token == "-column":
            args.columns = next(it)
        elif token == "-column:file":
            args.column_file = next(it)
        elif token == "-save:parts":
            args.single_file = False
        elif token in ("-dataset:parquet", "-dataset:csv"):
            args.dataset_format = token.split(":", 1)[1]
            if args.dataset_format == "csv":
                args.dataset_sep = next(it)
            args.dataset_path = next(it)
        elif token in ("-save:parquet", "-save:csv"):
            args.save_format = token.split(":", 1)[1]
            if args.save_format == "csv":
                args.save_sep = next(it)
            args.save_path = next(it)
        else:
            raise ValueError(f"unknown argument: {token}")
    if None in (args.mode, args.dataset_format, args.dataset_path, args.save_format, args.save_path):
        raise ValueError("a mode, -dataset:... and -save:... are required")
    return args


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    try:
        args = parse_arguments(sys.argv[1:] if argv is None else argv)
    except (ValueError, StopIteration) as exc:
        print(f"error: {exc}\n{__doc__}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("fieldscope").getOrCreate()
    report = run_command(
        spark,
        args.mode,
        args.dataset_format,
        args.dataset_path,
        args.save_format,
        args.save_path,
        dataset_sep=args.dataset_sep,
        save_sep=args.save_sep,
        columns=args.columns,
        column_file=args.column_file,
        single_file=args.single_file,
    )
    print(f"wrote {report.count()} report rows to {args.save_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
