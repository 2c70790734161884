"""Table profiles against their reference SQL."""

import pytest

from halyard.plans import tables
from halyard.plans.reference_sql import load
from tests.oracle import assert_matches

JOBS = {
    "table_profile": tables.table_profile,
    "column_describe": tables.column_describe,
    "unmatched_key_report": tables.unmatched_key_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    assert_matches(JOBS[name](spark, sf001), load(name), sf001)
