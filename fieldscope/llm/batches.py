"""Size of the batches that Spark hands to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARK_DEFAULT = "10000"
_TEXTS = "500"


def hold_few_texts(spark: SparkSession) -> None:
    """Let a Python worker hold at most 500 rows at a time, as whole texts are long.

    Sets the session's batch size, unless the session has one of its own.
    """
    if spark.conf.get(_SETTING) == _SPARK_DEFAULT:
        spark.conf.set(_SETTING, _TEXTS)
