"""The wide price table against the jobs it gathers, and model input against pandas."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pytest

from halyard.plans.fx import fx_four_hour_bars, fx_timeframe_join
from halyard.plans.fx_matrix import fx_model_matrix, model_matrix


def test_model_input_matches_pandas(spark, sf0001, tmp_path):
    out = str(tmp_path)
    got = fx_model_matrix(spark, sf0001, out).toPandas()
    table = spark.read.parquet(f"{out}/table").toPandas()
    assert len(table) == fx_four_hour_bars(spark, sf0001).count()
    slots = fx_timeframe_join(spark, sf0001).toPandas()
    both = table.merge(slots, on=["symbol", "window_start"], suffixes=("", "_slot"))
    assert np.allclose(both["close_s2"], both["close_s2_slot"], equal_nan=True) and both["adx_3"].notna().any()
    ahead = table.sort_values("window_start").groupby("symbol")["close"].shift(-2)
    assert np.allclose(table["target2"], ahead.reindex(table.index), equal_nan=True)

    x = table[[c for c in table if not re.fullmatch(r"symbol|window_start|year|(target|ret|class)\d", c)]].astype(float)
    keep = ~np.isinf(x).any(axis=1)
    x, early = x[keep], table["window_start"][keep] < pd.Timestamp("2018-01-01")
    filled = x.isna().sum()
    x = pd.get_dummies(x.fillna(0).astype({"month": int, "dayofweek": int}), columns=["month", "dayofweek"], dtype=float)
    assert got["feature"].tolist() == sorted(x.columns) and got["position"].tolist() == list(range(1, len(got) + 1))
    assert got["filled"].tolist() == [filled.get(c, 0) for c in got["feature"]]
    for column, rows in (("train_mean", x[early]), ("score_mean", x[~early])):
        assert np.allclose(got[column].astype(float), rows[got["feature"]].mean(), equal_nan=True)
    assert json.loads(spark.read.text(f"{out}/features").first()[0]) == got["feature"].tolist()
    for part, rows in (("train", early.sum()), ("score", (~early).sum())):
        written = spark.read.option("header", True).csv(f"{out}/{part}")
        assert written.count() == rows and (not rows or written.columns == [*got["feature"], "class1"])


def test_infinite_bars_are_left_out(spark):
    table = spark.sql("""select * from values (timestamp_ntz'2017-05-01', 1, 5, 0, double('inf'), 1.0), (timestamp_ntz'2018-05-02', 0, 5, 2, null, 2.0),
                         (timestamp_ntz'2017-06-02', 0, 6, 4, double('nan'), null) as t(window_start, class1, month, dayofweek, `a.b`, ret1)""")
    rows, names = model_matrix(table)
    assert sorted(names) == ["a.b", "dayofweek_2", "dayofweek_4", "month_5", "month_6"]
    got = {r.train: dict(zip(names, zip(r.x, r.gaps))) for r in rows.collect()}
    assert got[True]["a.b"] == got[False]["a.b"] == (0, 1)
    assert got[True]["month_6"] == got[False]["month_5"] == (1, 0) and got[True]["month_5"] == pytest.approx((0, 0))
