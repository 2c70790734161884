"""Recent delays upstream against a brute-force version, and the two chained models."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from halyard.plans.flights import flights
from halyard.plans.late_arrivals import late_arrival_two_stage_model, recent_upstream_delay


def brute(rows, days):
    found = {}
    for dest, hour, day in {(r[4], r[6], r[0]) for r in rows}:
        recent = [r for r in rows if timedelta(1) <= day - r[0] <= timedelta(days)]
        delays = []
        for origin, left in {(r[3], r[5]) for r in recent if (r[4], r[6]) == (dest, hour)}:
            came = [r[1] for r in recent if (r[4], r[6]) == (origin, left) and r[1] is not None]
            went = [r for r in recent if (r[3], r[5]) == (origin, left) and r[2] is not None]
            if came and went:
                delays.append(fmean(came))
        if delays:
            found[dest, day, hour] = fmean(delays)
    return found


def test_recent_upstream_delay_matches_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(500):  # close together in spring, with long gaps later
        day = date(2007, 12, 20) + timedelta(rng.choice([rng.randrange(12), rng.randrange(90)]))
        delays = [rng.choice([None, rng.randrange(-9, 60)]) for _ in range(2)]
        rows.append((day, *delays, *rng.sample("ABC", 2), rng.randrange(2), rng.randrange(2)))
    rows += rows[:20]
    f = spark.createDataFrame(rows, "day date, DepDelay int, ArrDelay int, Origin string, Dest string, dep_hour int, arr_hour int") \
        .withColumns({"Year": F.year("day"), "Month": F.month("day"), "DayofMonth": F.day("day")})
    for days in (1, 7):
        got = {(r.airport, r.d, r.hour): r.upstream_delay for r in recent_upstream_delay(f, days).collect()}
        assert got == pytest.approx(brute(rows, days)) and len(got) > 20


def test_models_are_saved_and_judge_every_flight(spark, sf0001, tmp_path):
    got = {r.split: r for r in late_arrival_two_stage_model(spark, sf0001, str(tmp_path)).collect()}
    arrived = flights(spark, sf0001).where("Cancelled = 0 and Diverted = 0 and ArrDelay is not null")
    for split, year in (("train", 2007), ("test", 2008)):
        rows = arrived.where(F.col("Year") == year)
        assert (got[split].n, got[split].late) == (rows.count(), rows.where("ArrDelay > 10").count())
        assert 0 <= got[split].accuracy <= 1 and got[split].predicted_late <= got[split].n
    assert got["train"].auc > 0.5
    assert all(PipelineModel.load(os.path.join(tmp_path, m)).stages for m in ("late", "minutes"))


def test_without_late_flights_there_are_no_predictions(spark, sf0001, tmp_path):
    punctual = flights(spark, sf0001).where("ArrDelay <= 10")
    punctual.write.parquet(str(tmp_path / "flights.parquet"))
    got = late_arrival_two_stage_model(spark, str(tmp_path)).collect()
    assert {r.split for r in got} == {"train", "test"}
    assert all(r.late == 0 and r.predicted_late is None and r.auc is None for r in got)
