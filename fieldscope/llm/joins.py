"""Joins of a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.sources.sinks import materialize

BROADCAST_ROWS = 100_000


def join_usually_small(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table of short rows, computed once and counted first.

    It is broadcast when it has at most 100,000 rows, which keeps ``rows`` in
    place; a longer one is joined by shuffling, with the same result.
    """
    small = materialize(small)
    return rows.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)
