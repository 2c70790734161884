"""The wide price table, one row per four-hour bar with all that the direction models may
learn from, and the model input made of it."""

from __future__ import annotations

import hashlib
import json

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.clean import qcol, select_matching
from halyard.plans.fx import CUTOFF, clean_bars, four_hour_bars, fx_timeframe_join, macro_changes, targets
from halyard.plans.fx_bank import indicator_bank
from halyard.plans.fx_events import bar_events, event_columns
from halyard.session import checkpoint_dir, scratch_path
from halyard.sources.files import snapshot, write_csv

NOT_FEATURES = r"^(symbol|window_start|year|(target|ret|class)\d)$"
CALENDAR = ["month", "dayofweek"]  # one feature per value


def _folder(spark: SparkSession, data_dir: str) -> str:
    return scratch_path(spark, f"fx_matrix_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")


def fx_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write and return the wide table: prices, the four one-hour slots of each bar, all
    indicators at periods 1 to 20, both currencies' macro events, the next three closes with
    returns and classes, and calendar parts (``dayofweek`` 0 is Monday)."""
    bar = ["symbol", "window_start"]
    bars = four_hour_bars(clean_bars(spark, data_dir)).where("symbol is not null and window_start is not null")
    ahead = targets(bars.withColumnRenamed("window_start", "ts")).drop("close").withColumnRenamed("ts", "window_start")
    wide = bars
    for more in (fx_timeframe_join(spark, data_dir).drop("close"), indicator_bank(bars),
                 event_columns(bars, bar_events(bars, macro_changes(spark, data_dir))), ahead):
        wide = wide.join(more, bar, "left")
    at = F.col("window_start")
    wide = wide.withColumns({"year": F.year(at), "month": F.month(at), "day": F.day(at), "hour": F.hour(at), "dayofweek": F.weekday(at)})
    return snapshot(wide, out_path or f"{_folder(spark, data_dir)}/table")


def model_matrix(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """The features of every bar as one array (``x``), with their names in its order, beside
    ``class1`` and ``train`` (before 2018).  ``gaps`` is 1 where a feature was null or NaN and
    became 0.  Bars with an infinite feature are left out.

    Features are the columns of the table by name, whatever events and periods it has; a
    calendar column gives a 0/1 feature for each value that occurs."""
    checkpoint_dir(table.sparkSession)
    names = [c for c in select_matching(table, NOT_FEATURES, invert=True).columns if c not in CALENDAR]

    def gap(x: Column) -> Column:
        return x.isNull() | F.isnan(x)

    rows = table.select("class1", (F.col("window_start") < F.lit(CUTOFF).cast("timestamp_ntz")).alias("train"), *CALENDAR,
                        F.array(*[qcol(c).cast("double") for c in names]).alias("raw"))
    rows = rows.where(~F.exists("raw", lambda x: F.coalesce(F.abs(x) == float("inf"), F.lit(False)))).checkpoint()
    levels = [(c, r[0]) for c in CALENDAR for r in rows.select(c).distinct().collect()]
    flags = F.array(*[(F.col(c) == v).cast("double") for c, v in levels]).cast("array<double>")
    x = F.concat(F.transform("raw", lambda x: F.when(gap(x), 0.0).otherwise(x)), flags)
    gaps = F.concat(F.transform("raw", lambda x: gap(x).cast("double")), F.transform(flags, lambda x: F.lit(0.0)))
    return rows.select("class1", "train", x.alias("x"), gaps.alias("gaps")), names + [f"{c}_{v}" for c, v in levels]


def fx_model_matrix(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the model input as headed CSV with ``class1`` (``<out_path>/train`` and
    ``/score``, bars before and from 2018) and the ordered feature list (``/features``).
    Returns for each feature how many gaps were filled and its mean in both parts."""
    out_path = out_path or _folder(spark, data_dir)
    rows, names = model_matrix(fx_feature_table(spark, data_dir, f"{out_path}/table"))
    order = sorted(range(len(names)), key=names.__getitem__)
    columns = [F.col("x")[i].alias(names[i]) for i in order]
    for part, where in (("train", F.col("train")), ("score", ~F.col("train"))):
        write_csv(rows.where(where).select(*columns, "class1"), f"{out_path}/{part}")
    spark.createDataFrame([(json.dumps([names[i] for i in order]),)], "features string").write.mode("overwrite").text(f"{out_path}/features")

    parts = {r.train: r for r in rows.groupBy("train").agg(
        Summarizer.mean(array_to_vector("x")).alias("mean"), Summarizer.sum(array_to_vector("gaps")).alias("filled")).collect()}
    means = [[float(parts[train].mean[i]) if train in parts else None for i in order] for train in (True, False)]
    filled = [int(sum(p.filled[i] for p in parts.values())) for i in order]
    return spark.createDataFrame([(n, names[i], *values) for n, (i, *values) in enumerate(zip(order, filled, *means), 1)],
                                 "position int, feature string, filled long, train_mean double, score_mean double")
