"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import tempfile

import pytest
from landed import data_root
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lapis-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lapis-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_check() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return f"{data_root()}/odd"
