"""Helpers shared by the training-data operators: reading tables, and writing
intermediate results where every executor can read them."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.session import checkpoint_dir
from halyard.sources.tables import table_path

ROW_BITS = 33  # of monotonically_increasing_id
BATCH_ROWS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, with the schema of its files.  Texts are
    long, so the session's Python workers get BATCH_ROWS rows at a time from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder: later
    steps read it back instead of recomputing it, on any executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ranked(df: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 0, in the given order over the whole
    table.  Rows are sorted in ranges; how many rows each range has tells where
    the next one begins.  Equal rows get different places."""
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    part, row = unused_name(df, "part_"), unused_name(df, "row_")
    place = F.monotonically_increasing_id()  # the partition, and below ROW_BITS the row
    placed = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(part, F.shiftright(place, ROW_BITS)).withColumn(row, place.bitwiseAND((1 << ROW_BITS) - 1)))
    sizes = sorted((r[0], r[1]) for r in placed.groupBy(part).count().collect())
    ends = itertools.accumulate(n for _, n in sizes)
    before = [(p, end - n) for (p, n), end in zip(sizes, ends)]
    starts = df.sparkSession.createDataFrame(before, f"{part} long, {name} long")
    return placed.join(F.broadcast(starts), part).withColumn(name, F.col(name) + F.col(row)).drop(part, row)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended while the frame already has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
