"""Currency-bar study: clean one-hour bid bars, aggregate them to four-hour
bars, and derive targets, direction labels, technical indicators and macro
features per symbol.

Every job starts from ``clean_bars``: one row per (symbol, ts), repeated
bars merged, NaN treated as missing.  Window features share one
``partitionBy(symbol).orderBy(ts)``; recursive indicators run per series in
``applyInPandas`` on the same partitioning."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.scalar import (
    month_label, nan_to_null, parse_local_time, pip_scale,
)
from halyard.operators.indicators import RECURSIVE_SCHEMA, recurrences
from halyard.operators.joins import checked_broadcast
from halyard.operators.series import (
    apply_per_series, ema_n, frame, pct_change, rolling_mad, rolling_max,
    rolling_min, rolling_std, rolling_sum, series_window, sma, wilder_n,
)
from halyard.operators.series_pairs import pair_features
from halyard.session import scratch_path
from halyard.sources.files import write_partitioned
from halyard.sources.tables import load_table

CUTOFF = "2018-01-01 00:00:00"


def _w():
    """The per-symbol series window (built lazily, inside a session)."""
    return series_window("symbol", "ts")


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fx_bars")


def with_parsed_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parse_local_time("time_local"))


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Raw bars whose local time cannot be parsed."""
    return with_parsed_time(raw).filter(F.col("ts").isNull())


def merge_bars(parsed: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): open/close are the largest non-missing
    values among the copies, high/low the extremes over all four prices
    (so high >= low even when a feed swapped them), volume the largest."""
    prices = [nan_to_null(c) for c in ("bid_open", "bid_high", "bid_low", "bid_close")]
    return (parsed.filter(F.col("ts").isNotNull())
            .groupBy("symbol", "ts")
            .agg(F.max(prices[0]).alias("open"), F.max(F.greatest(*prices)).alias("high"),
                 F.min(F.least(*prices)).alias("low"), F.max(prices[3]).alias("close"),
                 F.max("tick_volume").alias("volume"), F.count(F.lit(1)).cast("int").alias("copies")))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean one-hour series (lazy)."""
    return merge_bars(with_parsed_time(raw_bars(spark, data_dir)))


def fx_bar_cleaning(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw bars and write them partitioned by symbol (a rerun
    replaces each written symbol whole); returns the written table.  Bars whose
    time can't be parsed go to ``<out_path>_rejected``."""
    if out_path is None:
        tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
        out_path = scratch_path(spark, f"clean_bars_{tag}")
    quarantined_bars(load_table(spark, data_dir, "fx_bars")).write.mode("overwrite").parquet(f"{out_path}_rejected")
    bars = clean_bars(spark, data_dir)
    write_partitioned(bars, out_path, ["symbol"])
    return spark.read.schema(bars.schema).parquet(out_path).select(*bars.columns)


# ---------------------------------------------------------------- aggregates

def four_hour_start(ts: str) -> Column:
    """Start of the four-hour window (00, 04, 08 ... of each day) around a time."""
    return (F.date_trunc("hour", F.col(ts)) - F.make_dt_interval(hours=F.hour(ts) % 4)).cast("timestamp_ntz")


def four_hour_bars(bars: DataFrame) -> DataFrame:
    """Four-hour bars (windows start at 00, 04, 08 ... of each day)."""
    return (bars.withColumn("window_start", four_hour_start("ts"))
                .groupBy("symbol", "window_start")
                .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                     F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                     F.sum("volume").alias("volume"), F.count(F.lit(1)).cast("int").alias("bars")))


def fx_four_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-hour bars into four-hour bars per symbol."""
    return four_hour_bars(clean_bars(spark, data_dir))


def fx_timeframe_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour bars with the close and one-bar return of each one-hour slot
    (hour mod 4), one column set per slot.  Bar and slots come from one
    grouped aggregation of the one-hour bars."""
    bars = clean_bars(spark, data_dir)
    slot = F.hour("ts") % 4
    ret = pct_change(F.col("close"), F.col("open"))
    aggs = [F.max_by("close", "ts").alias("close")]
    aggs += [F.max(F.when(slot == s, F.col("close"))).alias(f"close_s{s}") for s in range(4)]
    aggs += [F.max(F.when(slot == s, ret)).alias(f"ret_s{s}") for s in range(4)]
    return bars.withColumn("window_start", four_hour_start("ts")).groupBy("symbol", "window_start").agg(*aggs)


def fx_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices per year and per year-month for each symbol."""
    bars = clean_bars(spark, data_dir)
    y, m = F.year("ts"), F.month("ts")
    grains = F.explode(F.array(
        F.struct(F.lit("year").alias("grain"), y.alias("year"), F.lit(0).alias("month"),
                 y.cast("string").alias("label")),
        F.struct(F.lit("month").alias("grain"), y.alias("year"), m.alias("month"),
                 month_label("ts").alias("label"))))
    e = bars.select("symbol", grains.alias("_g"), "open", "high", "low", "close") \
            .select("symbol", "_g.*", "open", "high", "low", "close")
    return e.groupBy("symbol", "grain", "year", "month", "label").agg(
        F.count(F.lit(1)).alias("bars"), F.avg("open").alias("mean_open"),
        F.avg("high").alias("mean_high"), F.avg("low").alias("mean_low"),
        F.avg("close").alias("mean_close"))


def fx_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak close per symbol, year and month, with the (earliest) bar time
    holding it."""
    bars = clean_bars(spark, data_dir).filter(F.col("close").isNotNull())
    return bars.groupBy("symbol", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.max("close").alias("peak_close"),
        F.min_by("ts", F.struct(-F.col("close"), F.col("ts"))).alias("peak_ts"))


def fx_pip_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar ranges and open-to-close moves in pips, with calendar parts."""
    bars = clean_bars(spark, data_dir)
    scale = pip_scale("symbol")
    return bars.select(
        "symbol", "ts", (F.abs(F.col("high") - F.col("low")) * scale).alias("range_pips"),
        (F.abs(F.col("close") - F.col("open")) * scale).alias("move_pips"),
        F.year("ts").alias("year"), F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"), F.weekday("ts").alias("weekday"), month_label("ts").alias("label"))


def fx_non_finite_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with bad prices (null, NaN, +-inf) zeroed ('zero') and raw
    bars with all four prices good ('drop'), stacked by mode."""
    from halyard.operators.clean import clean_non_finite
    raw = raw_bars(spark, data_dir).select("symbol", "time_local", "bid_open", "bid_high",
                                           "bid_low", "bid_close")
    prices = ["bid_open", "bid_high", "bid_low", "bid_close"]
    z = clean_non_finite(raw, prices, "zero").select(F.lit("zero").alias("mode"), *raw.columns)
    d = clean_non_finite(raw, prices, "drop").select(F.lit("drop").alias("mode"), *raw.columns)
    return z.unionByName(d)


# ---------------------------------------------------------------- targets

def targets(bars: DataFrame, horizons=(1, 2, 3), band: float = 0.0005, also: Sequence[str] = ()) -> DataFrame:
    """Closes 1..3 bars ahead, percent forward returns on the current close,
    and three-class labels (1 above +band, -1 below -band, else 0; a missing
    return is 0).  ``also`` names other columns of the bars to keep."""
    W = _w()
    cols = {}
    for h in horizons:
        cols[f"target{h}"] = F.lead("close", h).over(W)
    out = bars.select("symbol", "ts", "close", *also, *[c.alias(n) for n, c in cols.items()])
    rets = {f"ret{h}": F.when((F.col("close") != 0),
                              100.0 * (F.col(f"target{h}") - F.col("close")) / F.col("close"))
            for h in horizons}
    out = out.withColumns(rets)
    labels = {f"class{h}": F.when(F.col(f"ret{h}") > band, 1).when(F.col(f"ret{h}") < -band, -1)
              .otherwise(0).cast("int") for h in horizons}
    return out.withColumns(labels)


def fx_targets_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 1-3 bar closes, forward returns and direction labels."""
    return targets(clean_bars(spark, data_dir))


def fx_trailing_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing percent returns over 2-50 bars and rolling sample deviations
    of close over 5-20 bars."""
    W = _w()
    bars = clean_bars(spark, data_dir)
    c = F.col("close")
    cols = [pct_change(c, F.lag(c, n).over(W)).alias(f"ret_{n}") for n in (2, 5, 10, 20, 50)]
    cols += [rolling_std(c, W, n).alias(f"sd_{n}") for n in (5, 10, 20)]
    return bars.select("symbol", "ts", *cols)


def fx_cross_pair_features(spark: SparkSession, data_dir: str,
                           pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rolling correlation with, and trailing return of, a second symbol at
    the shared timestamps.  By default every ordered pair of symbols that
    share a timestamp; ``pairs`` restricts the output to given pairs."""
    bars = clean_bars(spark, data_dir).select("symbol", "ts", "close")
    return pair_features(bars, "symbol", "ts", "close", [3, 10, 20], [10, 20], pairs)


# ---------------------------------------------------------------- indicators

def window_indicators(bars: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """All frame-based indicators of a clean series in one window pass.  ``also`` names other
    columns of the bars to keep."""
    W = _w()
    h, l, c = F.col("high"), F.col("low"), F.col("close")
    cp = F.lag(c, 1).over(W)
    hp, lp = F.lag(h, 1).over(W), F.lag(l, 1).over(W)
    tp = (h + l + c) / 3
    tr = F.when(cp.isNull(), h - l).otherwise(F.greatest(h, cp) - F.least(l, cp))
    base = bars.select("symbol", "ts", "open", "high", "low", "close",
                       tp.alias("tp"), tr.alias("tr"), cp.alias("cp"), hp.alias("hp"),
                       lp.alias("lp"), ((h + l) / 2).alias("mid"), *also)
    tp_, tr_, cp_ = F.col("tp"), F.col("tr"), F.col("cp")
    bb_mid = sma(c, W, 20)
    bb_sd = rolling_std(c, W, 20)
    kc_mid = sma(tp_, W, 10)
    kc_rng = sma(h - l, W, 10)
    hi14, lo14 = rolling_max(h, W, 14), rolling_min(l, W, 14)
    rng14 = hi14 - lo14
    bp = c - F.least(l, cp_)
    uo_parts = {n: F.try_divide(rolling_sum(bp, W, n), rolling_sum(tr_, W, n)) for n in (7, 14, 28)}
    r = {n: c / F.lag(c, n).over(W) - 1 for n in (4, 8, 12, 16)}
    cols = {
        "bb_mid": bb_mid, "bb_up": bb_mid + 2 * bb_sd, "bb_dn": bb_mid - 2 * bb_sd,
        "dc_up": rolling_max(c, W, 20), "dc_dn": rolling_min(c, W, 20),
        "kc_mid": kc_mid, "kc_up": kc_mid + kc_rng, "kc_dn": kc_mid - kc_rng,
        "ichimoku_a": ((rolling_max(h, W, 4) + rolling_min(l, W, 4)) / 2
                       + (rolling_max(h, W, 16) + rolling_min(l, W, 16)) / 2) / 2,
        "cci4": F.try_divide(tp_ - sma(tp_, W, 4), 0.015 * rolling_mad(tp_, W, 4)),
        "dpo4": F.lag(c, 3).over(W) - sma(c, W, 4),
        "_r4": r[4], "_r8": r[8], "_r12": r[12], "_r16": r[16],
        "stoch_k": F.when(rng14 != 0, 100 * (c - lo14) / rng14),
        "williams_r": F.when(rng14 != 0, -100 * (hi14 - c) / rng14),
        "ao": sma(F.col("mid"), W, 5) - sma(F.col("mid"), W, 34),
        "uo": 100 * (4 * uo_parts[7] + 2 * uo_parts[14] + uo_parts[28]) / 7,
        "vi_plus4": F.try_divide(rolling_sum(F.abs(h - F.col("lp")), W, 4), rolling_sum(tr_, W, 4)),
        "vi_minus4": F.try_divide(rolling_sum(F.abs(l - F.col("hp")), W, 4), rolling_sum(tr_, W, 4)),
    }
    out = base.select("*", *[v.alias(k) for k, v in cols.items()])
    flags = {
        "bb_hi_flag": F.col("close") > F.col("bb_up"), "bb_lo_flag": F.col("close") < F.col("bb_dn"),
        "dc_hi_flag": F.col("close") >= F.col("dc_up"), "dc_lo_flag": F.col("close") <= F.col("dc_dn"),
        "kc_hi_flag": F.col("close") > F.col("kc_up"), "kc_lo_flag": F.col("close") < F.col("kc_dn"),
        "kst": 100 * (sma(F.col("_r4"), W, 4) + 2 * sma(F.col("_r8"), W, 4)
                      + 3 * sma(F.col("_r12"), W, 4) + 4 * sma(F.col("_r16"), W, 4)),
        "stoch_d": sma(F.col("stoch_k"), W, 3),
    }
    return out.withColumns(flags).drop("_r4", "_r8", "_r12", "_r16")


def recursive_indicators(bars: DataFrame) -> DataFrame:
    """EMA, MACD, TRIX, ATR, RSI, ADX, the mass-index ratio and TSI per
    series (one ``applyInPandas`` per symbol)."""
    return apply_per_series(bars.select("symbol", "ts", "high", "low", "close"),
                            "symbol", "ts", recurrences, RECURSIVE_SCHEMA)


def indicators(bars: DataFrame) -> DataFrame:
    """Window and recursive indicators side by side, keyed by (symbol, ts).  The recursive ones
    are added to the bars themselves, so that no series is joined with itself."""
    prices = ["open", "high", "low", "close"]

    def added(series: pd.DataFrame) -> pd.DataFrame:
        return recurrences(series).join(series[prices])

    schema = f"{RECURSIVE_SCHEMA}, {', '.join(f'{c} double' for c in prices)}"
    both = apply_per_series(bars.where(F.col("symbol").isNotNull()).select("symbol", "ts", *prices), "symbol", "ts", added, schema)
    out = window_indicators(both, [c for c in both.columns if c not in ("symbol", "ts", *prices)])
    return out.withColumn("mass", rolling_sum(F.col("mass_ratio"), _w(), 16))


def fx_ema_macd_trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA(12), MACD(4, 20) and TRIX(4) of close per symbol."""
    return recursive_indicators(clean_bars(spark, data_dir)).select(
        "symbol", "ts", "ema12", "macd", "trix")


def fx_adx_atr_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder ATR(14), RSI(14) and ADX(4) over bars with high, low and close."""
    bars = clean_bars(spark, data_dir).filter(
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull())
    return recursive_indicators(bars).select("symbol", "ts", "atr14", "rsi14", "adx4")


def fx_cci_dpo_kst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity channel index, detrended price and know-sure-thing."""
    return window_indicators(clean_bars(spark, data_dir)).select(
        "symbol", "ts", "cci4", "dpo4", "kst")


def fx_bands_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger, Donchian and Keltner bands with touch flags; Ichimoku span."""
    return window_indicators(clean_bars(spark, data_dir)).select(
        "symbol", "ts", "bb_mid", "bb_up", "bb_dn", "bb_hi_flag", "bb_lo_flag", "dc_up", "dc_dn",
        "dc_hi_flag", "dc_lo_flag", "kc_mid", "kc_up", "kc_dn", "kc_hi_flag", "kc_lo_flag",
        "ichimoku_a")


def fx_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic, Williams %R, ultimate, awesome, vortex, mass index, TSI."""
    return indicators(clean_bars(spark, data_dir)).select(
        "symbol", "ts", "stoch_k", "stoch_d", "williams_r", "ao", "uo", "vi_plus4", "vi_minus4",
        "mass", "tsi")


# ---------------------------------------------------------------- macro events

def macro_changes(spark: SparkSession, data_dir: str, shift_hours: int = 4) -> DataFrame:
    """Release rows with the shifted time, its day and relative surprise
    ``(actual - previous)/previous`` (0 when previous is 0 or null, or
    actual is null)."""
    ev = load_table(spark, data_dir, "macro_events")
    released = F.col("datetime_gmt") + F.make_dt_interval(hours=F.lit(shift_hours))
    change = F.when(F.col("actual").isNull() | F.col("previous").isNull() | (F.col("previous") == 0),
                    F.lit(0.0)).otherwise((F.col("actual") - F.col("previous")) / F.col("previous"))
    return ev.select("currency", F.trim(F.col("event")).alias("event"), released.alias("released"),
                     F.to_date(released).alias("day"), "volatility", change.alias("change"))


def macro_daily(spark: SparkSession, data_dir: str, shift_hours: int = 4) -> DataFrame:
    return macro_changes(spark, data_dir, shift_hours).groupBy("currency", "day").agg(
        F.count(F.lit(1)).alias("events"), F.avg("volatility").alias("mean_volatility"),
        F.avg("change").alias("mean_change"))


def fx_macro_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day: releases, mean volatility and mean surprise."""
    return macro_daily(spark, data_dir)


def fx_macro_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, currency and (trimmed) event name: releases, mean surprise
    and mean volatility: the long form of one column pair per event."""
    return macro_changes(spark, data_dir).groupBy("day", "currency", "event").agg(
        F.count(F.lit(1)).alias("releases"), F.avg("change").alias("change"),
        F.avg("volatility").alias("volatility"))


def with_macro(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach the day's macro summary of the base and quote currency of each
    bar (0 on days without releases).  The daily table is bounded by
    currencies x days and broadcast after a size check."""
    d = checked_broadcast(daily.select("currency", "day", "mean_volatility", "mean_change"))
    b = d.select(F.col("currency").alias("_bc"), F.col("day").alias("_bd"),
                 F.col("mean_volatility").alias("base_volatility"),
                 F.col("mean_change").alias("base_change"))
    q = d.select(F.col("currency").alias("_qc"), F.col("day").alias("_qd"),
                 F.col("mean_volatility").alias("quote_volatility"),
                 F.col("mean_change").alias("quote_change"))
    x = bars.withColumns({"_day": F.to_date("ts"), "_base": F.substring("symbol", 1, 3),
                          "_quote": F.substring("symbol", 4, 3)})
    x = x.join(b, (x["_base"] == b["_bc"]) & (x["_day"] == b["_bd"]), "left") \
         .join(q, (x["_quote"] == q["_qc"]) & (x["_day"] == q["_qd"]), "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in
             ("base_volatility", "base_change", "quote_volatility", "quote_change")}
    return x.withColumns(fills).drop("_day", "_base", "_quote", "_bc", "_bd", "_qc", "_qd")


def fx_bars_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean bar with the macro summary of both currencies that day."""
    bars = clean_bars(spark, data_dir).select("symbol", "ts", "close")
    return with_macro(bars, macro_daily(spark, data_dir)).select(
        "symbol", "ts", "close", "base_volatility", "base_change", "quote_volatility",
        "quote_change")


# ---------------------------------------------------------------- evaluation

def _macd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = clean_bars(spark, data_dir)
    t = targets(bars).select("symbol", "ts", "target1", "class1")
    rec = recursive_indicators(bars).select("symbol", "ts", "ema12", "macd")
    return t.join(rec, ["symbol", "ts"])


def fx_move_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test bars (from 2018) by size of move and of the error of the EMA(12)
    stand-in prediction, in pips, for cuts 19, 50 and 100 (strict)."""
    bars = clean_bars(spark, data_dir)
    t = targets(bars).select("symbol", "ts", "close", "target1")
    rec = recursive_indicators(bars).select("symbol", "ts", "ema12")
    j = t.join(rec, ["symbol", "ts"]).filter(
        F.col("close").isNotNull() & F.col("target1").isNotNull() & F.col("ema12").isNotNull()
        & (F.col("ts") >= F.lit(CUTOFF).cast("timestamp_ntz")))
    scale = pip_scale("symbol")
    move = F.abs(F.col("target1") - F.col("close")) * scale
    err = F.abs(F.col("target1") - F.col("ema12")) * scale
    cuts = (19, 50, 100)
    wide = j.agg(*[F.count_if((move > a) & (err > b)).alias(f"c{a}_{b}") for a in cuts for b in cuts])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("move_cut"), F.lit(b).alias("error_cut"), F.col(f"c{a}_{b}").alias("rows"))
        for a in cuts for b in cuts])).alias("e")).select("e.*")


def macd_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with the built MACD-sign prediction (rows with MACD)."""
    s = _macd_scores(spark, data_dir).filter(F.col("macd").isNotNull())
    return s.withColumn("predicted", F.signum("macd").cast("int")).withColumnRenamed("class1", "label")


def fx_direction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from halyard.operators.evaluation import confusion_matrix
    return confusion_matrix(macd_direction(spark, data_dir), "label", "predicted")


def fx_direction_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from halyard.operators.evaluation import classification_report, confusion_matrix
    return classification_report(confusion_matrix(macd_direction(spark, data_dir), "label", "predicted"))


def fx_direction_multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest ROC area per direction class of built probabilities
    from MACD (p_up = 0.8 s, p_down = 0.8 (1 - s), p_flat = 0.2)."""
    from halyard.operators.evaluation import auc
    s = macd_direction(spark, data_dir)
    sig = 1.0 / (1.0 + F.exp(-1000.0 * F.col("macd")))
    s = s.select("label", (0.8 * (1 - sig)).alias("p_down"), F.lit(0.2).alias("p_flat"),
                 (0.8 * sig).alias("p_up"))
    per_class = s.select("label", F.explode(F.array(
        F.struct(F.lit(-1).alias("class"), F.col("p_down").alias("score")),
        F.struct(F.lit(0).alias("class"), F.col("p_flat").alias("score")),
        F.struct(F.lit(1).alias("class"), F.col("p_up").alias("score")))).alias("_e")) \
        .select("label", "_e.*")
    return auc(per_class, F.col("label") == F.col("class"), F.col("score"), by=["class"])


def fx_close_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of one-bar returns per symbol (101 points)."""
    from halyard.operators.profile import kernel_density
    t = targets(clean_bars(spark, data_dir)).select("symbol", "ret1")
    return kernel_density(t, "symbol", "ret1", 101)


INDICATOR_FEATURES = ["ema12", "macd", "trix", "atr14", "rsi14", "adx4", "bb_mid", "bb_up", "bb_dn",
                      "dc_up", "dc_dn", "kc_mid", "kc_up", "kc_dn", "ichimoku_a", "stoch_k", "stoch_d", "williams_r", "ao", "uo", "vi_plus4",
                      "vi_minus4", "mass", "tsi"]


def fx_correlation_selection(spark: SparkSession, data_dir: str, cutoff: float = 0.3) -> DataFrame:
    """Indicator features whose correlation with the next close reaches the
    cutoff, measured on training rows (before 2018) only."""
    from halyard.operators.profile import correlation_matrix
    bars = clean_bars(spark, data_dir)
    feats = indicators(bars)
    t = targets(bars).select("symbol", "ts", "target1")
    j = feats.join(t, ["symbol", "ts"]).filter(F.col("ts") < F.lit(CUTOFF).cast("timestamp_ntz"))
    from halyard.functions.scalar import safe_corr
    aggs = []
    for i, f in enumerate(INDICATOR_FEATURES):
        both = F.col(f).isNotNull() & F.col("target1").isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), safe_corr(f, "target1").alias(f"r{i}")]
    wide = j.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
        for i, f in enumerate(INDICATOR_FEATURES)])).alias("e")) \
        .select("e.*", (F.abs(F.col("e.r")) >= cutoff).alias("kept")) \
        .select("feature", "n", "r", F.coalesce("kept", F.lit(False)).alias("kept"))
