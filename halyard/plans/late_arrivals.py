"""Will a flight be late, and by how much?  Two chained models on what is known
before the day of the flight, among it the recent delays upstream of its destination."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.scalar import date_from_parts
from halyard.operators.evaluation import auc
from halyard.plans.flights import flights, operated, with_clock
from halyard.session import checkpoint_dir, scratch_path

LEVELS = ["UniqueCarrier", "Month", "DayOfWeek", "dep_hour", "arr_hour"]
NUMBERS = ["Distance", "upstream_delay"]
LATE_MINUTES = 10
SPLITS = {2007: "train", 2008: "test"}


def following_days(rows: DataFrame, keys: list[str], days: int) -> DataFrame:
    """The dates (``d``) that have a row of their key among the ``days`` before them.  Each
    comes once for a key, from the latest such row, however closely the rows follow each other."""
    last = F.date_add("d", days)
    later = F.lead("d").over(Window.partitionBy(*keys).orderBy("d"))
    return rows.select(*keys, "d", F.least(last, F.coalesce(later, last)).alias("_last")) \
        .select(*keys, F.explode(F.sequence(F.date_add("d", 1), F.col("_last"))).alias("d"))


def recent_upstream_delay(f: DataFrame, days: int = 7) -> DataFrame:
    """For every destination, date and arrival hour that flights of ``f`` have: the mean
    delay upstream over the ``days`` before that date (``airport, d, hour, upstream_delay``).

    Upstream of an arrival are the airport-hours from which flights led to it in those days.
    Each counts once, with the mean departure delay of flights that arrived there then, and
    only if flights also left it.  Days are summed once per airport-hour and then over a
    sliding range."""
    f = f.withColumn("d", date_from_parts("Year", "Month", "DayofMonth"))
    node = ["airport", "hour"]
    ends = f.select(F.explode(F.array(
        F.struct(F.col("Dest").alias("airport"), F.col("arr_hour").alias("hour"),
                 F.col("DepDelay").alias("dep"), F.lit(None).cast("int").alias("arr")),
        F.struct(F.col("Origin").alias("airport"), F.col("dep_hour").alias("hour"),
                 F.lit(None).cast("int").alias("dep"), F.col("ArrDelay").alias("arr")))).alias("e"), "d").select("e.*", "d")
    daily = ends.dropna(subset=[*node, "d"]).groupBy(*node, "d").agg(
        F.sum("dep").alias("sum_dep"), F.count("dep").alias("n_dep"), F.count("arr").alias("n_arr"))
    # A date without flights has its own row (without sums) as long as earlier days reach it.
    dates = following_days(daily, node, days)
    before = Window.partitionBy(*node).orderBy(F.unix_date("d")).rangeBetween(-days, -1)
    nodes = daily.join(dates, [*node, "d"], "full").select(
        F.col("airport").alias("Origin"), F.col("hour").alias("dep_hour"), "d",
        (F.sum("sum_dep").over(before) / F.nullif(F.sum("n_dep").over(before), F.lit(0))).alias("dep"),
        F.sum("n_arr").over(before).alias("n_arr")).where("dep is not null and n_arr > 0")

    link = ["Origin", "dep_hour", "Dest", "arr_hour"]
    links = following_days(f.select(*link, "d").dropna().distinct(), link, days)
    wanted = f.select("Dest", "arr_hour", "d").distinct()
    return links.join(wanted, ["Dest", "arr_hour", "d"], "left_semi").join(nodes, ["Origin", "dep_hour", "d"]) \
        .groupBy(F.col("Dest").alias("airport"), "d", F.col("arr_hour").alias("hour")) \
        .agg(F.avg("dep").alias("upstream_delay"))


def late_arrival_rows(f: DataFrame) -> DataFrame:
    """Flights that arrived, with what is known before their day; the upstream delay is 0
    where no recent flight tells one, and so is an unknown distance."""
    f = with_clock(operated(f))
    upstream = recent_upstream_delay(f).select(
        F.col("airport").alias("Dest"), "d", F.col("hour").alias("arr_hour"), "upstream_delay")
    rows = f.where("ArrDelay is not null").withColumn("d", date_from_parts("Year", "Month", "DayofMonth"))
    return rows.join(upstream, ["Dest", "d", "arr_hour"], "left").select(
        "Year", "d", "ArrDelay", (F.col("ArrDelay") > LATE_MINUTES).cast("double").alias("late"),
        *[F.col(c).cast("string").alias(c) for c in LEVELS],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS])


def fit_late_arrivals(train: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """Whether a flight is late (logistic regression), and the minutes of those that are
    (linear regression).  Levels that training lacks have an indicator of their own."""
    def fit(rows: DataFrame, model) -> PipelineModel:
        index = StringIndexer(inputCols=LEVELS, outputCols=[f"{c}_index" for c in LEVELS], handleInvalid="keep")
        encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"{c}_levels" for c in LEVELS])
        gather = VectorAssembler(inputCols=[*encode.getOutputCols(), *NUMBERS], outputCol="features")
        return Pipeline(stages=[index, encode, gather, model]).fit(rows)
    return (fit(train, LogisticRegression(labelCol="late", regParam=1e-4)),
            fit(train.where("late = 1"), LinearRegression(labelCol="ArrDelay", regParam=1e-3)))


def late_arrival_two_stage_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict late arrivals and their minutes: fitted on the flights of 2007, judged on
    both years.  Both models are saved in ``out_dir`` (``late`` and ``minutes``).  Without
    late flights to learn from there is no model, and the measures of predictions are null."""
    checkpoint_dir(spark)
    split = F.element_at(F.create_map(*[F.lit(x) for pair in SPLITS.items() for x in pair]), F.col("Year"))
    rows = late_arrival_rows(flights(spark, data_dir)).where(F.col("Year").isin(*SPLITS)) \
        .withColumn("split", split).checkpoint()
    counts = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("late") == 1).alias("late")]
    train = rows.where("split = 'train'")
    if train.where("late = 1").isEmpty():
        nothing = F.lit(None).cast("double")
        return rows.groupBy("split").agg(*counts).select("split", "n", "late", F.lit(None).cast("long").alias(
            "predicted_late"), nothing.alias("accuracy"), nothing.alias("auc"), nothing.alias("rmse"))
    late, minutes = fit_late_arrivals(train)
    out_dir = out_dir or scratch_path(spark, f"late_arrivals_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    late.write().overwrite().save(os.path.join(out_dir, "late"))
    minutes.write().overwrite().save(os.path.join(out_dir, "minutes"))

    scored = late.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("p"))
    scored = minutes.transform(scored).withColumn("as_late", F.col("p") >= 0.5).checkpoint()
    error = F.when(F.col("as_late"), F.pow(F.col("prediction") - F.col("ArrDelay"), 2))
    found = scored.groupBy("split").agg(
        *counts, F.count_if("as_late").alias("predicted_late"),
        F.avg((F.col("as_late") == (F.col("late") == 1)).cast("double")).alias("accuracy"),
        F.sqrt(F.avg(error)).alias("rmse"))
    areas = auc(scored, F.col("late") == 1, F.col("p"), ["split"])
    return found.join(areas, "split").select("split", "n", "late", "predicted_late", "accuracy", "auc", "rmse")
