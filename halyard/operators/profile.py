"""Aggregations and profiles: grouped means, shapes, frequency tables,
describe, correlations, histograms, densities and trends.

Every operator is one (or two) grouped aggregations, so Spark combines
partial aggregates map-side before the shuffle; results are small tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions.scalar import safe_corr
from halyard.operators.clean import qcol


def group_profile(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, str],
                  min_count: int | None = None, count_name: str = "flights") -> DataFrame:
    """Row count and means per group; keep groups with ``count > min_count``
    whose means are all non-null.  ``measures`` maps output name to column."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.avg(qcol(src)).alias(out) for out, src in measures.items()]
    out = df.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        cond = F.col(count_name) > min_count
        for name in measures:
            cond = cond & F.col(name).isNotNull()
        out = out.filter(cond)
    return out


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_distinct(qcol(col)).alias("count"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency table of several columns in long form ``(column, value,
    count)``; null is its own value.  One scan: each row emits one entry per
    column and a single grouped count follows."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), qcol(c).cast("string").alias("value"))
        for c in cols]))
    return (df.select(entries.alias("e"))
              .groupBy(F.col("e.column").alias("column"), F.col("e.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column, one aggregate pass: nulls, NaN in floating
    columns and empty strings in text columns count as missing.  A first row
    ``_table`` carries the row count and the column count."""
    kinds = dict(df.dtypes)

    def missing(c: str) -> Column:
        m = qcol(c).isNull()
        if kinds[c] in ("double", "float"):
            m = m | F.isnan(qcol(c))
        elif kinds[c] == "string":
            m = m | (qcol(c) == "")
        return m

    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing(c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit("_table").alias("column"), F.col("_rows").alias("rows"),
                        F.lit(len(df.columns)).cast("long").alias("nulls"))]
    entries += [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                         F.col(f"m{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return (wide.select(F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(table_name).alias("table_name"), "e.column", "e.rows", "e.nulls"))


def describe(df: DataFrame, cols: Sequence[str], table_name: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    numeric columns over their finite non-null values, all columns in one
    aggregation pass.  Long form, one row per column; quartiles interpolate
    linearly at position ``(count-1)*q`` (exact ``percentile``, whose state
    is a map of distinct values)."""
    aggs = []
    for i, c in enumerate(cols):
        v = qcol(c).cast("double")
        g = F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), v)
        aggs += [F.count(g).alias(f"n{i}"), F.avg(g).alias(f"a{i}"),
                 F.stddev_samp(g).alias(f"s{i}"), F.min(g).alias(f"lo{i}"),
                 F.percentile(g, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(g).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"), F.col(f"lo{i}").alias("min"),
        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
        F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)]
    out = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample Pearson r for every ordered pair of distinct columns over rows
    where both are non-null (pairwise complete), null when n < 2 or a side is
    constant.  Each row is unpivoted into one entry per column pair and the
    entries are aggregated per pair: one scan, a small generated aggregate,
    and a partial aggregation that sends one row per pair and partition."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("p"), qcol(a).cast("double").alias("vx"), qcol(b).cast("double").alias("vy"))
        for i, (a, b) in enumerate(pairs)]))
    long = df.select(entries.alias("e")).select("e.*")
    both = F.col("vx").isNotNull() & F.col("vy").isNotNull()
    # Grouping on the pair's number keeps the hash key a small integer.
    per_pair = long.groupBy("p").agg(F.count_if(both).alias("n"), safe_corr("vx", "vy").alias("r"))
    xs, ys = F.array(*[F.lit(a) for a, _ in pairs]), F.array(*[F.lit(b) for _, b in pairs])
    per_pair = per_pair.select(F.element_at(xs, F.col("p") + 1).alias("x"),
                               F.element_at(ys, F.col("p") + 1).alias("y"), "n", "r")
    return per_pair.select(F.explode(F.array(
        F.struct("x", "y", "n", "r"),
        F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "n", "r"))).alias("e")).select("e.*")


def equal_width_bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``v`` over ``[lo, hi]``; the maximum falls in
    the last bin, and a constant range puts everything in bin 1."""
    raw = F.floor((v - lo) / (hi - lo) * bins) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bin counts of one column over its range (non-null values)."""
    vals = df.select(qcol(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return (vals.join(F.broadcast(rng), how="inner")
                .select(equal_width_bin(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
                .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))


def scatter_bins(df: DataFrame, x: str, y: str, x_bins: int, y_bins: int) -> DataFrame:
    """Two-dimensional equal-width counts over rows with both values."""
    vals = df.select(qcol(x).cast("double").alias("x"), qcol(y).cast("double").alias("y")) \
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    rng = vals.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                   F.min("y").alias("ylo"), F.max("y").alias("yhi"))
    return (vals.join(F.broadcast(rng), how="inner")
                .select(equal_width_bin(F.col("x"), F.col("xlo"), F.col("xhi"), x_bins).alias("x_bin"),
                        equal_width_bin(F.col("y"), F.col("ylo"), F.col("yhi"), y_bins).alias("y_bin"))
                .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")))


def box_stats(df: DataFrame, key: Column, value: str) -> DataFrame:
    """Count, extremes and interpolated quartiles per group."""
    q = F.percentile(qcol(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.filter(qcol(value).isNotNull()).groupBy(key.alias("grp"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(qcol(value)).alias("min"),
                   q.alias("_q"), F.max(qcol(value)).alias("max"))
              .select("grp", "n", "min", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


def anova(df: DataFrame, target: str, factor: str) -> DataFrame:
    """One-way analysis of variance: between and within sums of squares,
    degrees of freedom, mean squares and F."""
    rows = df.filter(qcol(target).isNotNull())
    groups = rows.groupBy(qcol(factor).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(qcol(target)).alias("m"),
        (F.var_pop(qcol(target)) * F.count(F.lit(1))).alias("ss"))
    whole = Window.partitionBy()
    # ``groups`` is an aggregate over the factor's levels, so a window over
    # all of it is a small, single-task step.
    g = groups.select(
        "*", F.sum("n").over(whole).alias("tot_n"),
        (F.sum(F.col("n") * F.col("m")).over(whole) / F.sum("n").over(whole)).alias("tot_m"),
        F.count(F.lit(1)).over(whole).alias("n_groups"))
    tot = g.agg(F.sum(F.col("n") * (F.col("m") - F.col("tot_m")) ** 2).alias("ssb"),
                F.sum("ss").alias("ssw"), F.first("tot_n").alias("tot_n"),
                F.first("n_groups").alias("n_groups"))
    t = tot.select(
        (F.col("n_groups") - 1).cast("long").alias("dfb"),
        (F.col("tot_n") - F.col("n_groups")).cast("long").alias("dfw"), "ssb", "ssw")
    t = t.select("*", F.when(F.col("dfb") > 0, F.col("ssb") / F.col("dfb")).alias("msb"),
                 F.when(F.col("dfw") > 0, F.col("ssw") / F.col("dfw")).alias("msw"))
    return t.select(F.explode(F.array(
        F.struct(F.lit("between").alias("source"), F.col("dfb").alias("df"),
                 F.col("ssb").alias("sum_sq"), F.col("msb").alias("mean_sq"),
                 F.when(F.col("msw") != 0, F.col("msb") / F.col("msw")).alias("f")),
        F.struct(F.lit("within").alias("source"), F.col("dfw").alias("df"),
                 F.col("ssw").alias("sum_sq"), F.col("msw").alias("mean_sq"),
                 F.lit(None).cast("double").alias("f")))).alias("e")).select("e.*")


def grid_points(lo: Column, hi: Column, points: int) -> Column:
    """Array of ``(index, value)`` structs: ``points`` equally spaced values
    from ``lo`` to ``hi`` inclusive."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.struct(i.alias("grid_index"),
                           (lo + (hi - lo) * i / F.lit(points - 1)).alias("g")))


def kernel_density(df: DataFrame, key: str, value: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` values from the
    group's min to max; Scott bandwidth ``s * n^(-1/5)``.  Groups with fewer
    than two values or zero spread give no rows.  Each value is expanded over
    the grid and partial sums are combined per (group, grid point)."""
    vals = df.select(qcol(key).alias("k"), qcol(value).cast("double").alias("v")) \
             .filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.groupBy("k").agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                                  F.min("v").alias("lo"), F.max("v").alias("hi")) \
                .filter((F.col("n") >= 2) & (F.col("s") > 0)) \
                .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    stats = stats.withColumn("grid", grid_points(F.col("lo"), F.col("hi"), points))
    z = F.lit(1.0 / math.sqrt(2 * math.pi))
    expanded = vals.join(F.broadcast(stats), "k").select(
        "k", "v", "h", "n", F.explode("grid").alias("p"))
    return (expanded.groupBy("k", F.col("p.grid_index").alias("grid_index"))
                    .agg(F.first("p.g").alias("x"),
                         F.sum(F.exp(-0.5 * ((F.col("p.g") - F.col("v")) / F.col("h")) ** 2) * z
                               / F.col("h")).alias("_s"), F.first("n").alias("n"))
                    .select(F.col("k").alias(key), "grid_index", "x",
                            (F.col("_s") / F.col("n")).alias("density")))


def smooth_trend(df: DataFrame, x: str, y: str, points: int = 40,
                 span: float = 0.25) -> DataFrame:
    """Local linear trend with tricube weights: at each of ``points`` grid
    values from min to max x, a weighted least-squares line with bandwidth
    ``span * (max - min)``; trend is its value at the grid point."""
    vals = df.select(qcol(x).cast("double").alias("x"), qcol(y).cast("double").alias("y")) \
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")) \
              .withColumn("h", F.lit(span) * (F.col("hi") - F.col("lo"))) \
              .withColumn("grid", grid_points(F.col("lo"), F.col("hi"), points))
    e = vals.join(F.broadcast(rng), how="inner").select(
        "x", "y", "h", F.explode("grid").alias("p"))
    # Moments are taken about the grid point (u = x - g, |u| < h), which keeps
    # the sums well conditioned; the fitted value at g is the intercept.
    u = F.col("x") - F.col("p.g")
    d = F.abs(u) / F.col("h")
    e = e.select(u.alias("u"), "y", F.col("p.grid_index").alias("grid_index"),
                 F.col("p.g").alias("g"), "x",
                 F.when(d < 1, F.pow(1 - F.pow(d, 3), 3)).otherwise(0.0).alias("w"))
    s = e.groupBy("grid_index").agg(
        F.first("g").alias("distance"), F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("u")).alias("swu"),
        F.sum(F.col("w") * F.col("u") * F.col("u")).alias("swuu"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("u") * F.col("y")).alias("swuy"),
        F.count_distinct(F.when(F.col("w") > 0, F.col("x"))).alias("nx"))
    den = F.col("sw") * F.col("swuu") - F.col("swu") * F.col("swu")
    slope = F.try_divide(F.col("sw") * F.col("swuy") - F.col("swu") * F.col("swy"), den)
    trend = F.try_divide(F.col("swy") - slope * F.col("swu"), F.col("sw"))
    return s.select("grid_index", "distance",
                    F.when((F.col("nx") >= 2) & (den > 0), trend).alias("trend"),
                    F.col("sw").alias("weight_sum"))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``rows`` and the exact ``median`` of ``value`` in every group; null and NaN count
    as rows only.

    Equal values are counted before they are sorted, and running sums of the counts
    find the middle, so a group is never held in memory, as Spark's sorts spill."""
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    counts = df.select(*keys, v.alias("_v")).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    known = F.sum(F.when(F.col("_v").isNotNull(), F.col("_n")).otherwise(0))
    group = Window.partitionBy(*keys)
    placed = counts.withColumns({"_upto": known.over(group.orderBy("_v")), "_all": known.over(group)})
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col("_v"))) for more in (0, 1)]
    return placed.groupBy(*keys).agg(F.sum("_n").alias("rows"), ((middle[0] + middle[1]) / 2).alias("median"))
