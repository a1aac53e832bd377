"""Shared fixtures: one local Spark session and the table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and ``odd``, a small copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def tiny_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = build_session("local[4]", 8, app_name="shelfwise-tests", extra={
        "spark.checkpoint.dir": os.path.join(scratch, "work"),
        "spark.local.dir": os.path.join(scratch, "local"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
