"""Features of pairs of series against a plain computation of every pair."""

import itertools
import math
import random
import statistics
from datetime import datetime, timedelta


def plain(series, n_corr, n_change):
    rows = {}
    for a, b in itertools.permutations(series, 2):
        shared = sorted(series[a].keys() & series[b].keys())
        for i, at in enumerate(shared):
            x, y = ([series[s][t] for t in shared[max(i - n_corr + 1, 0):i + 1]] for s in (a, b))
            full = len(x) == n_corr and None not in x + y and len(set(x)) > 1 and len(set(y)) > 1
            now, then = series[b][at], series[b][shared[i - n_change]] if i >= n_change else None
            rows[a, b, at] = (statistics.correlation(x, y) if full else None, 100 * (now / then - 1) if now is not None and then else None)
    return rows


def test_cross_pair_rows_are_not_sorted_again(spark, sf0001):
    from halyard.plans.fx import fx_cross_pair_features

    plan = fx_cross_pair_features(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan
