"""Time-series operators over ordered series (one series per key).

Offsets count rows (bars), not time.  Windows are ``partitionBy(key)
.orderBy(ts)``; a rolling value over ``n`` rows is null until its frame holds
``n`` non-null inputs.  Recursive indicators (exponential and Wilder
smoothing) cannot be written as window frames, because each value depends on
the previous output; they run in one Arrow-batched ``applyInPandas`` per
series, sorted inside the function, after the window features, so the
series is shuffled once.

A series is bounded by its time span (after cleaning there is at most one
row per key and timestamp), so one series fits one task whatever the size
of the table; growth adds series, which spread over tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str | Sequence[str], ts: str) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(ts)


def frame(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def rolling(agg: Callable[[Column], Column], x: Column, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the last ``n`` rows, null unless all ``n`` are present
    and non-null."""
    fw = frame(w, n)
    return F.when(F.count(x).over(fw) == n, agg(x).over(fw))


def sma(x: Column, w: WindowSpec, n: int) -> Column:
    return rolling(F.avg, x, w, n)


def rolling_sum(x: Column, w: WindowSpec, n: int) -> Column:
    return rolling(F.sum, x, w, n)


def rolling_max(x: Column, w: WindowSpec, n: int) -> Column:
    return rolling(F.max, x, w, n)


def rolling_min(x: Column, w: WindowSpec, n: int) -> Column:
    return rolling(F.min, x, w, n)


def rolling_std(x: Column, w: WindowSpec, n: int) -> Column:
    return rolling(F.stddev_samp, x, w, n)


def rolling_mad(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean absolute deviation of the last ``n`` values from their mean."""
    fw = frame(w, n)
    vals = F.collect_list(x).over(fw)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v) / F.size(vals)
    mad = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + F.abs(v - mean)) / F.size(vals)
    return F.when(F.count(x).over(fw) == n, mad)


def pct_change(x: Column, base: Column) -> Column:
    """``100 * (x / base - 1)``; null when either is null or the base is 0."""
    return F.when(base != 0, 100.0 * (x / base - 1.0))


# ------------------------------------------------------------ recurrences

def ema_np(x: np.ndarray, alpha: float, warmup: int) -> np.ndarray:
    """``y = alpha*x + (1-alpha)*y_prev`` over the non-null inputs, seeded
    with the first; NaN at null inputs and before the ``warmup``-th input."""
    x = np.asarray(x, dtype=float)
    out = np.full(x.shape, np.nan)
    ok = ~np.isnan(x)
    vals = x[ok]
    if len(vals) == 0:
        return out
    y = pd.Series(vals).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    y[: max(warmup - 1, 0)] = np.nan
    out[ok] = y
    return out


def ema_n(x: np.ndarray, n: int) -> np.ndarray:
    """EMA(n): alpha = 2/(n+1), reported from the n-th non-null input."""
    return ema_np(x, 2.0 / (n + 1), n)


def wilder_n(x: np.ndarray, n: int) -> np.ndarray:
    """Wilder smoothing: alpha = 1/n, reported from the n-th non-null input."""
    return ema_np(x, 1.0 / n, n)


def apply_per_series(df: DataFrame, key: str, ts: str,
                     fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on each series sorted by ``ts`` (Arrow-batched
    ``applyInPandas``); ``fn`` receives and returns pandas frames."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(ts, kind="stable").reset_index(drop=True))

    return df.groupBy(key).applyInPandas(run, schema=schema)
