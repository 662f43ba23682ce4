"""Shared fixtures: one local Spark session and the extract folders.

The folder holding the sf0.001, sf0.01 and sf0.1 extracts (and the small
``odd`` copy with NULLs and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stocksight.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "stocksight-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.enabled": "false",
                                        "spark.ui.showConsoleProgress": "false"})
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sc.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def smallest():
    return data("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data("odd")
