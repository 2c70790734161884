"""Shared fixtures: one local Spark session for the whole run and the folder
of study tables (``$TEST_DATA_DIR/sf0.01`` by default scale)."""

from __future__ import annotations

import os
import tempfile

import pytest

from halyard.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app_name="halyard-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="halyard-test-ckpt-"))
    yield s
    s.stop()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
