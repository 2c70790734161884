"""House jobs against their reference SQL, plus model properties."""

import pytest

from halyard.operators.profile import exact_medians
from halyard.plans.reference_sql import load


def test_medians_of_odd_groups(spark):
    nan = float("nan")
    rows = [("a", 1.0), ("a", 1.0), ("a", 4.0), ("a", 9.0), ("b", 3.0), ("b", nan), ("b", None), ("c", nan), (None, 2.0), (None, 5.0)]
    got = exact_medians(spark.createDataFrame(rows, "k string, x double"), ["k"], "x").collect()
    assert {r.k: (r["rows"], r["median"]) for r in got} == {"a": (4, 2.5), "b": (3, 3.0), "c": (1, None), None: (2, 3.5)}
