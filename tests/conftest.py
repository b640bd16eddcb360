"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    from peoplestar.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(master="local[4]", shuffle_partitions=8, app="peoplestar-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "peoplestar.output.dir": os.path.join(scratch, "out")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
