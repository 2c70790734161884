"""Flight delay study: who and when is late, how delays spread between
airports, and the tables behind the delay models.

Inputs are the raw ``flights`` records plus the fixed ``planes`` and
``airports`` registries.  "Operated" flights are those neither cancelled nor
diverted; every row counts as given (re-sent copies included) unless a job
says otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.scalar import (
    clock_hour, date_from_parts, day_part, digits_year, safe_corr, week_of_month,
)
from halyard.operators.joins import checked_broadcast
from halyard.operators.profile import (
    anova, correlation_matrix, equal_width_bin, group_profile, histogram, scatter_bins,
    smooth_trend, value_counts,
)
from halyard.sources.tables import load_table

DELAY_MEANS = {"mean_arr_delay": "ArrDelay", "mean_dep_delay": "DepDelay",
               "mean_weather_delay": "WeatherDelay"}


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights")


def operated(df: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return df.filter((F.col("Cancelled") == 0) & (F.col("Diverted") == 0))


def with_clock(df: DataFrame) -> DataFrame:
    """Scheduled departure/arrival hours and day parts."""
    return df.withColumns({
        "dep_hour": clock_hour("CRSDepTime"), "arr_hour": clock_hour("CRSArrTime"),
    }).withColumns({
        "dep_daypart": day_part("dep_hour"), "arr_daypart": day_part("arr_hour"),
    })


# ---------------------------------------------------------------- profiles

def carrier_delay_ranking(spark: SparkSession, data_dir: str, min_count: int = 1000,
                          k: int = 10) -> DataFrame:
    """Least-late carriers: per-carrier counts and mean delays, kept above a
    count threshold, the ``k`` best by mean arrival delay with ties kept
    (competition rank)."""
    prof = group_profile(operated(flights(spark, data_dir)), ["UniqueCarrier"],
                         {"mean_arr_delay": "ArrDelay", "mean_dep_delay": "DepDelay",
                          "mean_nas_delay": "NASDelay"}, min_count=min_count)
    # The profile has one row per carrier, so ranking it is a small step.
    ranked = prof.withColumn("rank", F.rank().over(Window.orderBy("mean_arr_delay")).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def carrier_profile(df: DataFrame) -> DataFrame:
    """Per-carrier counts and mean delays of operated flights (no threshold)."""
    return group_profile(operated(df), ["UniqueCarrier"],
                         {"mean_arr_delay": "ArrDelay", "mean_dep_delay": "DepDelay",
                          "mean_nas_delay": "NASDelay"})


def _by_grains(df: DataFrame, grains: list[tuple[str, Column, Column]], min_count: int,
               key_names=("bucket1", "bucket2")) -> DataFrame:
    """Profile several groupings in one scan: each row is expanded into one
    entry per grain and a single grouped aggregation follows (partial
    aggregation happens before the shuffle)."""
    k1, k2 = key_names
    entries = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), a.alias(k1), b.alias(k2)) for g, a, b in grains]))
    expanded = df.select(entries.alias("_e"), "ArrDelay", "DepDelay", "WeatherDelay") \
                 .select("_e.*", "ArrDelay", "DepDelay", "WeatherDelay")
    return group_profile(expanded, ["grain", k1, k2], DELAY_MEANS, min_count=min_count)


def delay_profile_by_airport(spark: SparkSession, data_dir: str,
                             min_count: int = 2000) -> DataFrame:
    """Busy airports' delay profile at the origin and at the destination."""
    f = operated(flights(spark, data_dir))
    roles = F.explode(F.array(F.struct(F.lit("origin").alias("role"), F.col("Origin").alias("airport")),
                              F.struct(F.lit("dest").alias("role"), F.col("Dest").alias("airport"))))
    e = f.select(roles.alias("_r"), "ArrDelay", "DepDelay", "WeatherDelay") \
         .select("_r.*", "ArrDelay", "DepDelay", "WeatherDelay")
    return group_profile(e, ["role", "airport"], DELAY_MEANS, min_count=min_count)


def delay_profile_by_calendar(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Delay profile by month, month-day, month-week and weekday."""
    f = operated(flights(spark, data_dir))
    zero = F.lit(0)
    return _by_grains(f, [
        ("month", F.col("Month"), zero),
        ("month_day", F.col("Month"), F.col("DayofMonth")),
        ("month_week", F.col("Month"), week_of_month("DayofMonth")),
        ("weekday", F.col("DayOfWeek"), zero),
    ], min_count)


def delay_profile_by_clock(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Delay profile by scheduled departure hour, arrival hour and day part."""
    f = with_clock(operated(flights(spark, data_dir)))
    zero = F.lit(0)
    return _by_grains(f, [
        ("dep_hour", F.col("dep_hour"), zero),
        ("arr_hour", F.col("arr_hour"), zero),
        ("dep_daypart", F.col("dep_daypart"), zero),
        ("arr_daypart", F.col("arr_daypart"), zero),
        ("arr_hour_daypart", F.col("arr_hour"), F.col("arr_daypart")),
    ], min_count)


def unique_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of tail numbers registered exactly once, with the build
    year normalised (``built_year``; '' / 'None' / '0000' give null)."""
    planes = load_table(spark, data_dir, "planes")
    return (planes.groupBy("tailnum")
                  .agg(F.count(F.lit(1)).alias("_n"), F.first("aircraft_type").alias("aircraft_type"),
                       F.first("engine_type").alias("engine_type"), F.first("year").alias("_year"))
                  .filter(F.col("_n") == 1)
                  .select("tailnum", "aircraft_type", "engine_type",
                          digits_year("_year").alias("built_year")))


def delay_profile_by_plane(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Delay profile by plane age and by aircraft and engine type; tail
    numbers registered twice or not at all are left out."""
    f = operated(flights(spark, data_dir))
    planes = checked_broadcast(unique_planes(spark, data_dir))
    j = f.join(planes, f["TailNum"] == planes["tailnum"], "inner")
    age = (F.col("Year") - F.col("built_year"))
    age_ok = F.col("built_year").isNotNull() & (age >= 0) & (age < 1500)
    entries = F.filter(F.array(
        F.struct(F.lit("age").alias("grain"), F.when(age_ok, age.cast("string")).alias("key1"),
                 F.lit("").alias("key2"), age_ok.alias("ok")),
        F.struct(F.lit("type").alias("grain"), F.col("aircraft_type").alias("key1"),
                 F.col("engine_type").alias("key2"), F.lit(True).alias("ok"))),
        lambda e: e["ok"])
    e = j.select(F.explode(entries).alias("_e"), "ArrDelay", "DepDelay", "WeatherDelay") \
         .select("_e.grain", "_e.key1", "_e.key2", "ArrDelay", "DepDelay", "WeatherDelay")
    return group_profile(e, ["grain", "key1", "key2"], DELAY_MEANS, min_count=min_count)


def delay_profile_by_location(spark: SparkSession, data_dir: str,
                              min_count: int = 2000) -> DataFrame:
    """Delay profile by airport, city, state and country at each end."""
    f = operated(flights(spark, data_dir))
    ap = checked_broadcast(load_table(spark, data_dir, "airports")
                           .select("iata", "city", "state", "country"))
    o = ap.select(*[F.col(c).alias(f"o_{c}") for c in ap.columns])
    d = ap.select(*[F.col(c).alias(f"d_{c}") for c in ap.columns])
    j = f.join(o, f["Origin"] == o["o_iata"], "left").join(d, f["Dest"] == d["d_iata"], "left")
    roles = F.explode(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("Origin").alias("airport"),
                 F.col("o_city").alias("city"), F.col("o_state").alias("state"),
                 F.col("o_country").alias("country")),
        F.struct(F.lit("dest").alias("role"), F.col("Dest").alias("airport"),
                 F.col("d_city").alias("city"), F.col("d_state").alias("state"),
                 F.col("d_country").alias("country"))))
    e = j.select(roles.alias("_r"), "ArrDelay", "DepDelay", "WeatherDelay") \
         .select("_r.*", "ArrDelay", "DepDelay", "WeatherDelay")
    return group_profile(e, ["role", "airport", "city", "state", "country"], DELAY_MEANS,
                         min_count=min_count)


CORRELATION_MEASURES = ["ArrDelay", "DepDelay", "CarrierDelay", "WeatherDelay", "NASDelay",
                        "SecurityDelay", "LateAircraftDelay", "Distance", "TaxiIn", "TaxiOut",
                        "AirTime"]


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of delay and timing measures."""
    return correlation_matrix(flights(spark, data_dir), CORRELATION_MEASURES)


def delay_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of carriers, cancellation codes and tail numbers."""
    return value_counts(flights(spark, data_dir), ["UniqueCarrier", "CancellationCode", "TailNum"])


def delay_anova_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way analysis of variance of arrival delay across carriers."""
    return anova(flights(spark, data_dir), "ArrDelay", "UniqueCarrier")


def delay_quantiles_approx(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of arrival and departure delay
    per carrier (Greenwald-Khanna sketches, rank error at most n/accuracy)."""
    f = flights(spark, data_dir)
    e = f.select("UniqueCarrier", F.explode(F.array(
        F.struct(F.lit("ArrDelay").alias("measure"), F.col("ArrDelay").cast("double").alias("v")),
        F.struct(F.lit("DepDelay").alias("measure"), F.col("DepDelay").cast("double").alias("v")))
    ).alias("_e")).select("UniqueCarrier", "_e.*").filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (e.groupBy("UniqueCarrier", "measure")
             .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("UniqueCarrier", "measure", "n", F.col("_q")[0].alias("q25"),
                     F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
                     F.col("_q")[3].alias("q99")))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of arrival delay (50 bins) and 30 x 30 counts of departure
    against arrival delay."""
    f = flights(spark, data_dir)
    h = histogram(f, "ArrDelay", 50).select(F.lit("hist").alias("kind"), F.col("bin").alias("x_bin"),
                                            F.lit(0).alias("y_bin"), "count")
    s = scatter_bins(f, "DepDelay", "ArrDelay", 30, 30).select(
        F.lit("scatter").alias("kind"), "x_bin", "y_bin", "count")
    return h.unionByName(s)


def delay_residual_profile(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Residual mean and spread along the fitted value of ArrDelay ~ DepDelay.

    The fitted value is linear in DepDelay, so its equal-width bin is computed
    from the (integer) predictor itself, which places rows on bin edges
    exactly rather than by floating-point luck."""
    f = flights(spark, data_dir).filter(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
    x, y = F.col("DepDelay").cast("double"), F.col("ArrDelay").cast("double")
    fit = f.agg((F.covar_pop(x, y) / F.var_pop(x)).alias("b"), F.avg(x).alias("mx"),
                F.avg(y).alias("my"), F.min(x).alias("xlo"), F.max(x).alias("xhi"))
    fit = fit.select("b", "xlo", "xhi", (F.col("my") - F.col("b") * F.col("mx")).alias("a"))
    fit = fit.select("*", F.least(F.col("a") + F.col("b") * F.col("xlo"),
                                  F.col("a") + F.col("b") * F.col("xhi")).alias("lo"),
                     F.greatest(F.col("a") + F.col("b") * F.col("xlo"),
                                F.col("a") + F.col("b") * F.col("xhi")).alias("hi"))
    scored = f.join(F.broadcast(fit), how="inner")
    up = F.col("b") >= 0
    pos = F.when(up, x - F.col("xlo")).otherwise(F.col("xhi") - x)
    raw = F.floor(pos * bins / (F.col("xhi") - F.col("xlo"))) + 1
    b = scored.select(
        (y - (F.col("a") + F.col("b") * x)).alias("residual"), "lo", "hi",
        F.when(F.col("xhi") == F.col("xlo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
         .cast("int").alias("bin"))
    return (b.groupBy("bin").agg(
                F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean_residual"),
                F.stddev_samp("residual").alias("sd_residual"),
                F.first("lo").alias("lo"), F.first("hi").alias("hi"))
             .select("bin",
                     (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("bin") - 1) / bins).alias("bin_low"),
                     (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("bin") / bins).alias("bin_high"),
                     "n", "mean_residual",
                     F.when(F.col("n") > 1, F.col("sd_residual")).alias("sd_residual")))


def delay_trend_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local linear (tricube) trend of arrival delay against distance."""
    return smooth_trend(flights(spark, data_dir), "Distance", "ArrDelay", points=40, span=0.25)


def delay_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operated flight with historical mean delays of its calendar day,
    carrier and route (0 where a history has no value).  Histories are small
    aggregates over bounded keys, broadcast after a size check, so the flight
    rows are never shuffled."""
    f = operated(flights(spark, data_dir))
    day = f.groupBy("Month", "DayofMonth").agg(F.avg("ArrDelay").alias("hist_day_arr"),
                                               F.avg("DepDelay").alias("hist_day_dep"))
    car = f.groupBy("UniqueCarrier").agg(F.avg("ArrDelay").alias("hist_carrier_arr"),
                                         F.avg("WeatherDelay").alias("hist_carrier_weather"),
                                         F.avg("NASDelay").alias("hist_carrier_nas"))
    route = f.groupBy("Origin", "Dest").agg(F.avg("ArrDelay").alias("hist_route_arr"),
                                            F.avg("LateAircraftDelay").alias("hist_route_late_aircraft"))
    j = (f.select("UniqueCarrier", "FlightNum", "Origin", "Dest", "Month", "DayofMonth", "ArrDelay")
          .join(checked_broadcast(day), ["Month", "DayofMonth"], "left")
          .join(checked_broadcast(car), ["UniqueCarrier"], "left")
          .join(checked_broadcast(route), ["Origin", "Dest"], "left"))
    hist = ["hist_day_arr", "hist_day_dep", "hist_carrier_arr", "hist_carrier_weather",
            "hist_carrier_nas", "hist_route_arr", "hist_route_late_aircraft"]
    return j.select("UniqueCarrier", "FlightNum", "Origin", "Dest", "Month", "DayofMonth",
                    "ArrDelay", *[F.coalesce(F.col(h), F.lit(0.0)).alias(h) for h in hist])


def carrier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier indicator levels (none dropped) with their counts, plus the
    moments that standardise distance (both deviation conventions)."""
    f = flights(spark, data_dir)
    levels = f.filter(F.col("UniqueCarrier").isNotNull()).groupBy(F.col("UniqueCarrier").alias("level")) \
              .agg(F.count(F.lit(1)).alias("count"))
    levels = levels.select("level", "count", *[F.lit(None).cast("double").alias(c)
                                               for c in ("mean", "std_pop", "std_samp")])
    d = F.col("Distance").cast("double")
    dist = f.agg(F.count(d).alias("count"), F.avg(d).alias("mean"),
                 F.stddev_pop(d).alias("std_pop"), F.stddev_samp(d).alias("std_samp")) \
            .select(F.lit("_distance").alias("level"), "*")
    return levels.unionByName(dist)


# ---------------------------------------------------------------- predictions

def _simple_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built stand-in prediction: predicted = DepDelay, actual = ArrDelay."""
    return (flights(spark, data_dir)
            .filter(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
            .select("Year", "Month", F.col("ArrDelay").cast("double").alias("actual"),
                    F.col("DepDelay").cast("double").alias("predicted")))


def arrival_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, maximum error, MAPE, R², adjusted R² and correlation of
    the simple arrival prediction per month and over all rows (Month 0)."""
    from halyard.operators.evaluation import regression_report
    p = _simple_prediction(spark, data_dir)
    e = p.select(F.explode(F.array(F.col("Month"), F.lit(0))).alias("Month"), "actual", "predicted")
    return regression_report(e, ["Month"], "actual", "predicted", p_terms=1)


def monthly_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted arrival delay per month, 2007 ('early')
    against 2008 ('late')."""
    p = _simple_prediction(spark, data_dir)
    split = F.when(F.col("Year") == 2007, "early").when(F.col("Year") == 2008, "late")
    return (p.withColumn("split", split).filter(F.col("split").isNotNull())
             .groupBy("split", "Month")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_actual"),
                  F.avg("predicted").alias("mean_predicted")))


def stacked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored outputs of two simple predictors stacked with a source tag."""
    f = flights(spark, data_dir).filter(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
    keep = ["UniqueCarrier", "FlightNum", "Origin", "Dest", F.col("ArrDelay").alias("actual")]
    a = f.select(F.lit("dep").alias("source"), *keep, F.col("DepDelay").alias("predicted"))
    b = f.select(F.lit("dep_plus_taxi").alias("source"), *keep,
                 (F.col("DepDelay") + F.col("TaxiOut")).alias("predicted"))
    return a.unionByName(b)


def scores_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stack the two simple predictors' scores with a source tag, write them
    as headed CSV files (the folder is replaced on rerun) and return the
    exported rows read back with their schema."""
    import hashlib

    from halyard.session import scratch_path
    from halyard.sources.files import write_csv
    df = stacked_scores(spark, data_dir)
    if out_path is None:
        tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
        out_path = scratch_path(spark, f"scores_csv_{tag}")
    write_csv(df, out_path)
    return spark.read.schema(df.schema).option("header", True).csv(out_path)
