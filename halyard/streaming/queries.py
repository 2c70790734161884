"""The streaming jobs run over a data folder: the named table's files are
the stream; outputs and checkpoints go to a fresh folder under the
cluster's shared checkpoint location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from halyard.session import scratch_path


def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def _arriving(data_dir: str, table: str) -> str:
    """The table's files, whether they lie in the data folder or in folders of their own."""
    return os.path.join(data_dir, f"{table}*.parquet")
