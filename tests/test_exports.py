"""Score export: headed CSV files whose rows equal the stacked scores, and a
rerun replaces the folder instead of adding to it."""

from __future__ import annotations

import os
import tempfile

from halyard.plans import flights


def test_rerun_replaces_export(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="scores-"), "csv")
    first = flights.scores_csv_export(spark, sf0001, out_path=out).count()
    again = flights.scores_csv_export(spark, sf0001, out_path=out)
    assert again.count() == first == flights.stacked_scores(spark, sf0001).count()
    assert again.columns == ["source", "UniqueCarrier", "FlightNum", "Origin", "Dest", "actual", "predicted"]
    assert sorted(again.collect()) == sorted(flights.stacked_scores(spark, sf0001).collect())
    lines = spark.read.text(out).filter("value LIKE 'source,%'").count()
    assert lines == len([f for f in os.listdir(out) if f.endswith(".csv")])
