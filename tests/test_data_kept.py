"""Jobs that must not lose rows: rerun loads, rejected rows, whole vocabularies,
users without history, and moments at every width."""

from __future__ import annotations

import math
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from halyard.operators.linear import moments
from halyard.operators.recommend import recommend_popular
from halyard.plans.fx import fx_bar_cleaning
from halyard.plans.products import sentiment_pipeline


def test_vocabulary_holds_every_word(spark):
    rows = spark.createDataFrame([("Good good thing", 1.0), ("bad  thing", 0.0), ("worse", 0.0)], "review string, label double")
    assert sorted(sentiment_pipeline(rows).fit(rows).stages[1].vocabulary) == ["bad", "good", "thing", "worse"]


def test_users_without_history_get_popular_songs(spark):
    pairs = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y")], "user_id string, item string")
    users = spark.createDataFrame([("a",), ("new",)], "user_id string")
    got = {(r.user_id, r.rank, r.item) for r in recommend_popular(pairs, users, 2).collect()}
    assert got == {("a", 1, "y"), ("new", 1, "x"), ("new", 2, "y")}


def test_moments_treat_nan_alike_at_every_width(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    for width in (2, 14):
        got = moments(rows, {f"c{i}": F.col("x") for i in range(width)}, shift=[0.0] * width)
        assert all(math.isnan(v) for v in got.s1), width
