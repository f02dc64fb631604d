"""Intermediate results that are written to the checkpoint folder."""

import time

from pyspark.sql import functions as F

from fieldscope.sources import sinks


def test_shuffle_files_go_once_a_result_is_stored(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        names = (path.rsplit("/", 1)[-1] for path in manager.getAllFiles().mkString("\n").split("\n"))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffles()
    setting = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = sinks.materialize(counts)
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert {r["k"]: r["count"] for r in stored.collect()} == {r["k"]: r["count"] for r in counts.collect()}
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
