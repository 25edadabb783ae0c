"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("edgeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")
    ) else os.path.join(data_root, "odd")
