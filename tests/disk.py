"""Which shuffle files a local session keeps on disk."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def shuffle_files(spark: SparkSession) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def soon_gone(spark: SparkSession, before: set[str], seconds: float = 20) -> bool:
    """Whether all files that are not in ``before`` go; Spark removes them in the background."""
    end = time.time() + seconds
    while left := shuffle_files(spark) - before:
        if time.time() > end:
            return False
        time.sleep(0.2)
    return not left
