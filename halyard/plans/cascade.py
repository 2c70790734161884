"""Delay cascade: do delays at an airport-hour line up with delays at the
airport-hours its flights lead to?

Nodes are airport-hours, links are scheduled routes between them.  Both are
aggregates over bounded keys (airports x 25 hours, routes x hours), so every
join below is between small tables; the flight rows themselves are scanned
and partially aggregated once.  The per-probe trailing-window lookup, which
would otherwise be one query per probe, becomes an equi-join: each daily
aggregate is expanded to the probe dates whose window covers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.scalar import date_from_parts, day_part
from halyard.operators.joins import checked_broadcast
from halyard.operators.profile import correlation_matrix
from halyard.plans.flights import flights, operated, with_clock


def node_delays(f: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (airport, hour): ``dep`` = mean departure delay of flights arriving
    then, ``arr`` = mean arrival delay of flights leaving then; both must
    exist.  (That arriving flights contribute departure delays is the study's
    definition.)"""
    keys = list(extra_keys)
    arriving = f.groupBy(*keys, F.col("Dest").alias("airport"), F.col("arr_hour").alias("hour")) \
                .agg(F.avg("DepDelay").alias("dep"))
    leaving = f.groupBy(*keys, F.col("Origin").alias("airport"), F.col("dep_hour").alias("hour")) \
               .agg(F.avg("ArrDelay").alias("arr"))
    return arriving.join(leaving, [*keys, "airport", "hour"], "inner") \
                   .filter(F.col("dep").isNotNull() & F.col("arr").isNotNull())


def link_delays(f: DataFrame) -> DataFrame:
    """Mean delays per (Origin, Dest, dep_hour, arr_hour)."""
    return f.groupBy("Origin", "Dest", "dep_hour", "arr_hour").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay"))


def _operated_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clock(operated(flights(spark, data_dir)))


def summary(f: DataFrame, limit: float | None = 121.0) -> DataFrame:
    """Per downstream (Dest, arr_hour): means over its links of the upstream
    node's dep, arr and dep + arr, and of the downstream node's; each link
    counts once whatever its traffic.  With ``limit``, keep rows whose two
    totals lie strictly inside (-limit, limit)."""
    nodes = node_delays(f)
    links = f.select("Origin", "Dest", "dep_hour", "arr_hour").distinct()
    up = nodes.select(F.col("airport").alias("Origin"), F.col("hour").alias("dep_hour"),
                      F.col("dep").alias("u_dep"), F.col("arr").alias("u_arr"))
    down = nodes.select(F.col("airport").alias("Dest"), F.col("hour").alias("arr_hour"),
                        F.col("dep").alias("d_dep"), F.col("arr").alias("d_arr"))
    j = links.join(up, ["Origin", "dep_hour"]).join(down, ["Dest", "arr_hour"])
    out = j.groupBy("Dest", "arr_hour").agg(
        F.count(F.lit(1)).alias("links"),
        F.avg("u_dep").alias("up_dep"), F.avg("u_arr").alias("up_arr"),
        F.avg(F.col("u_dep") + F.col("u_arr")).alias("up_total"),
        F.avg("d_dep").alias("down_dep"), F.avg("d_arr").alias("down_arr"),
        F.avg(F.col("d_dep") + F.col("d_arr")).alias("down_total"))
    if limit is not None:
        out = out.filter((F.col("up_total") > -limit) & (F.col("up_total") < limit)
                         & (F.col("down_total") > -limit) & (F.col("down_total") < limit))
    return out


def cascade_node_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-hour nodes of the cascade."""
    return node_delays(_operated_clock(spark, data_dir))


def cascade_link_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-hour links of the cascade with their traffic and mean delays."""
    return link_delays(_operated_clock(spark, data_dir))


def cascade_summary(spark: SparkSession, data_dir: str, limit: float = 121.0) -> DataFrame:
    """Upstream against downstream delay per downstream airport-hour."""
    return summary(_operated_clock(spark, data_dir), limit)


def cascade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among the six cascade measures."""
    return correlation_matrix(cascade_summary(spark, data_dir),
                              ["up_dep", "up_arr", "up_total", "down_dep", "down_arr", "down_total"])


def flights_with_upstream_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight (cancelled and diverted included) with the all-history
    upstream delay total of its destination and scheduled arrival hour, 0
    when there is none.  The summary has at most airports x 25 rows; it is
    broadcast after a size check, so the flight rows are not shuffled."""
    f = flights(spark, data_dir)
    s = summary(with_clock(operated(f)), limit=None).select(
        "Dest", F.col("arr_hour").alias("_arr_hour"), F.col("up_total").alias("_up"))
    out = f.withColumn("_arr_hour", F.floor(F.col("CRSArrTime") / 100).cast("int")) \
           .join(checked_broadcast(s), ["Dest", "_arr_hour"], "left")
    return out.select("UniqueCarrier", "FlightNum", "Year", "Month", "DayofMonth", "Origin", "Dest",
                      "CRSArrTime", "ArrDelay", F.coalesce("_up", F.lit(0.0)).alias("upstream_total"))


def upstream_delay(f: DataFrame, probes: DataFrame, days: int) -> DataFrame:
    """For probes (airport, probe_date, hour): over flights dated in
    ``(probe_date - days, probe_date]``, the links into (airport, hour) that
    have an upstream node, and the mean of that node's dep and arr.

    Daily sums and counts per node and the daily link set are expanded to
    the probe dates whose window covers them, which turns the range condition
    into an equi-join on the probe date."""
    f = f.withColumn("d", date_from_parts("Year", "Month", "DayofMonth"))
    cover = F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("probe_date")
    probe_dates = checked_broadcast(probes.select("probe_date").distinct())

    def spread(df: DataFrame) -> DataFrame:
        return df.select("*", cover).drop("d").join(probe_dates, "probe_date", "left_semi")

    arr_day = f.groupBy(F.col("Dest").alias("airport"), F.col("arr_hour").alias("hour"), "d").agg(
        F.sum("DepDelay").alias("s_dep"), F.count("DepDelay").alias("n_dep"))
    dep_day = f.groupBy(F.col("Origin").alias("airport"), F.col("dep_hour").alias("hour"), "d").agg(
        F.sum("ArrDelay").alias("s_arr"), F.count("ArrDelay").alias("n_arr"))
    a = spread(arr_day).groupBy("airport", "hour", "probe_date").agg(
        (F.sum("s_dep") / F.sum("n_dep")).alias("dep"))
    b = spread(dep_day).groupBy("airport", "hour", "probe_date").agg(
        (F.sum("s_arr") / F.sum("n_arr")).alias("arr"))
    nodes = a.join(b, ["airport", "hour", "probe_date"]).filter(
        F.col("dep").isNotNull() & F.col("arr").isNotNull())
    link_day = f.select("Origin", "Dest", "dep_hour", "arr_hour", "d").distinct()
    links = spread(link_day).select(
        F.col("Dest").alias("airport"), F.col("arr_hour").alias("hour"), "probe_date",
        "Origin", "dep_hour").distinct()
    links = links.join(probes.select("airport", "probe_date", "hour").distinct(),
                       ["airport", "probe_date", "hour"], "left_semi")
    up = nodes.select(F.col("airport").alias("Origin"), F.col("hour").alias("dep_hour"),
                      "probe_date", F.col("dep").alias("u_dep"), F.col("arr").alias("u_arr"))
    j = links.join(up, ["Origin", "dep_hour", "probe_date"])
    return j.groupBy("airport", "probe_date", "hour").agg(
        F.count(F.lit(1)).alias("links"), F.avg("u_dep").alias("dep"), F.avg("u_arr").alias("arr"))


def upstream_delay_probe(spark: SparkSession, data_dir: str, days: int = 7,
                         probe_day: int = 15) -> DataFrame:
    """Mean upstream delay over a trailing window for probes built from the
    flights themselves: every (Dest, date, scheduled arrival hour) on day
    ``probe_day`` of a month, for kind 'dep' and kind 'arr'."""
    f = _operated_clock(spark, data_dir)
    raw = flights(spark, data_dir)
    probes = raw.filter(F.col("DayofMonth") == probe_day).select(
        F.col("Dest").alias("airport"),
        date_from_parts("Year", "Month", "DayofMonth").alias("probe_date"),
        F.floor(F.col("CRSArrTime") / 100).cast("int").alias("hour")).distinct()
    r = upstream_delay(f, probes, days)
    kinds = F.explode(F.array(F.struct(F.lit("dep").alias("kind"), F.col("dep").alias("value")),
                              F.struct(F.lit("arr").alias("kind"), F.col("arr").alias("value"))))
    return r.select("airport", "probe_date", "hour", F.lit(days).alias("days"), "links",
                    kinds.alias("_k")).select("airport", "probe_date", "hour", "days",
                                              "_k.kind", "links", "_k.value")


def daypart_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and arrival day part: unweighted mean of route-level
    mean delays beside the destination's own mean delays."""
    f = operated(flights(spark, data_dir)).withColumn(
        "daypart", day_part(F.floor(F.col("CRSArrTime") / 100)))
    routes = f.groupBy("Origin", "Dest", "daypart").agg(
        F.avg("ArrDelay").alias("r_arr"), F.avg("DepDelay").alias("r_dep"))
    by_route = routes.groupBy("Dest", "daypart").agg(
        F.count(F.lit(1)).alias("routes"), F.avg("r_arr").alias("route_arr"),
        F.avg("r_dep").alias("route_dep"))
    own = f.groupBy("Dest", "daypart").agg(F.avg("ArrDelay").alias("own_arr"),
                                           F.avg("DepDelay").alias("own_dep"))
    return by_route.join(own, ["Dest", "daypart"]).select(
        "Dest", "daypart", "routes", "route_arr", "route_dep", "own_arr", "own_dep")
