"""Technical indicators against their definitions, written out one bar at a time.
The bars are made up: a random walk with a flat stretch and a jump."""

from __future__ import annotations

import datetime
import math
import random
import statistics

import pytest

from halyard.plans import fx

START = datetime.datetime(2016, 1, 4)


def made_up_bars(n: int = 150) -> list[tuple[float, float, float]]:
    rng, price, bars = random.Random(4), 1.1, []
    for i in range(n):
        if 60 <= i < 90:
            bars.append((price, price, price))
            continue
        price += rng.gauss(0, 0.002) + 0.05 * (i == 120)
        bars.append((price + rng.random() * 0.002, price - rng.random() * 0.002, price))
    return bars


BARS = made_up_bars()
HIGH, LOW, CLOSE = ([b[i] for b in BARS] for i in range(3))
TYPICAL = [sum(b) / 3 for b in BARS]


def smoothed(x: list, n: int, alpha: float) -> list:
    out, value, seen = [], None, 0
    for v in x:
        if v is not None:
            value, seen = v if value is None else alpha * v + (1 - alpha) * value, seen + 1
        out.append(value if v is not None and seen >= n else None)
    return out


def ema(x: list, n: int) -> list:
    return smoothed(x, n, 2 / (n + 1))


def wilder(x: list, n: int) -> list:
    return smoothed(x, n, 1 / n)


def over(x: list, n: int, of) -> list:
    return [of(x[i - n + 1:i + 1]) if i >= n - 1 and None not in x[i - n + 1:i + 1] else None for i in range(len(x))]


def each(of, *columns: list) -> list:
    def value(*row):
        try:
            return None if None in row else of(*row)
        except ZeroDivisionError:
            return None
    return [value(*row) for row in zip(*columns)]


def back(x: list, n: int = 1) -> list:
    return [None] * n + x[:-n]


TRUE_RANGE = [HIGH[0] - LOW[0], *each(lambda h, l, c: max(h, c) - min(l, c), HIGH, LOW, back(CLOSE))[1:]]


def expected(n: int) -> dict[str, list]:
    """All indicators at period ``n``."""
    gain, loss = (each(lambda c, b: max(sign * (c - b), 0.0), CLOSE, back(CLOSE)) for sign in (1, -1))
    up, down = each(lambda h, b: h - b, HIGH, back(HIGH)), each(lambda l, b: b - l, LOW, back(LOW))
    plus, minus = (each(lambda a, b: a if a > b and a > 0 else 0.0, x, y) for x, y in ((up, down), (down, up)))
    apart = each(lambda p, m: 100 * abs(p - m) / (p + m) if p + m else 0.0, wilder(plus, n), wilder(minus, n))
    triple = ema(ema(ema(CLOSE, n), n), n)
    mean, moved = statistics.fmean, over(TRUE_RANGE, n, sum)
    stoch = each(lambda c, h, l: 100 * (c - l) / (h - l), CLOSE, over(HIGH, n, max), over(LOW, n, min))
    middle, typical, width = over(CLOSE, n, mean), over(TYPICAL, n, mean), over([h - l for h, l in zip(HIGH, LOW)], n, mean)
    deviation = over(CLOSE, n, statistics.stdev) if n > 1 else [None] * len(BARS)
    away = over(TYPICAL, n, lambda x: 0.0 if min(x) == max(x) else mean([abs(v - mean(x)) for v in x]))
    return {
        "adx": wilder(apart, n), "atr": wilder(TRUE_RANGE, n),
        "rsi": each(lambda u, d: 100 * u / (u + d) if u + d else 50.0, wilder(gain, n), wilder(loss, n)),
        "cci": each(lambda t, m, a: (t - m) / (0.015 * a), TYPICAL, typical, away),
        "dpo": each(lambda b, m: b - m, back(CLOSE, n // 2 + 1), middle),
        "trix": each(lambda t, b: 100 * (t / b - 1), triple, back(triple)),
        "vi_plus": each(lambda a, m: a / m, over(each(lambda h, b: abs(h - b), HIGH, back(LOW)), n, sum), moved),
        "vi_minus": each(lambda a, m: a / m, over(each(lambda l, b: abs(l - b), LOW, back(HIGH)), n, sum), moved),
        "stoch_k": stoch, "stoch_d": over(stoch, 3, mean), "bb_mid": middle,
        "bb_up": each(lambda m, s: m + 2 * s, middle, deviation), "bb_dn": each(lambda m, s: m - 2 * s, middle, deviation),
        "dc_up": over(CLOSE, n, max), "dc_dn": over(CLOSE, n, min),
        "kc_mid": typical, "kc_up": each(lambda m, w: m + w, typical, width), "kc_dn": each(lambda m, w: m - w, typical, width)}


def same(got: list, want: list, name: str) -> None:
    for i, (g, w) in enumerate(zip(got, want, strict=True)):
        assert (g is None) == (w is None), (name, i, g, w)
        assert g is None or math.isclose(g, w, rel_tol=1e-6, abs_tol=1e-6), (name, i, g, w)


def frame(spark, time: str):
    rows = [(s, START + datetime.timedelta(hours=4 * i), h, h, l, c, 1) for s in ("A", "B") for i, (h, l, c) in enumerate(BARS)]
    return spark.createDataFrame(rows, f"symbol string, {time} timestamp_ntz, open double, high double, low double, close double, volume long")


def test_single_periods_follow_the_definitions(spark):
    got = fx.indicators(frame(spark, "ts")).where("symbol = 'A'").orderBy("ts").collect()
    four, ten, fourteen, twenty = map(expected, (4, 10, 14, 20))
    want = {"adx4": four["adx"], "cci4": four["cci"], "dpo4": four["dpo"], "trix": four["trix"], "vi_plus4": four["vi_plus"],
            "vi_minus4": four["vi_minus"], "atr14": fourteen["atr"], "rsi14": fourteen["rsi"], "stoch_k": fourteen["stoch_k"],
            "stoch_d": fourteen["stoch_d"]}
    want |= {c: twenty[c] for c in ("bb_mid", "bb_up", "bb_dn", "dc_up", "dc_dn")} | {c: ten[c] for c in ("kc_mid", "kc_up", "kc_dn")}
    want |= {"ema12": ema(CLOSE, 12), "macd": each(lambda a, b: a - b, ema(CLOSE, 4), ema(CLOSE, 20))}
    rates = {n: each(lambda c, b: c / b - 1, CLOSE, back(CLOSE, n)) for n in (4, 8, 12, 16)}
    want["kst"] = each(lambda a, b, c, d: 100 * (a + 2 * b + 3 * c + 4 * d), *(over(r, 4, statistics.fmean) for r in rates.values()))
    high, low = over(HIGH, 14, max), over(LOW, 14, min)
    want["williams_r"] = each(lambda c, h, l: -100 * (h - c) / (h - l), CLOSE, high, low)
    middle = [(h + l) / 2 for h, l in zip(HIGH, LOW)]
    want["ao"] = each(lambda a, b: a - b, over(middle, 5, statistics.fmean), over(middle, 34, statistics.fmean))
    spans = [each(lambda h, l: (h + l) / 2, over(HIGH, n, max), over(LOW, n, min)) for n in (4, 16)]
    want["ichimoku_a"] = each(lambda a, b: (a + b) / 2, *spans)
    for name, values in want.items():
        same([r[name] for r in got], values, name)
    assert all(r.bb_hi_flag == (r.close > r.bb_up) for r in got if r.bb_up is not None)
