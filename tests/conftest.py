"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return start_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample", "odd as if large"])
def each_data(
    request: pytest.FixtureRequest, spark: SparkSession, small_data: str, odd_data: str
) -> Iterator[str]:
    """Run a test on the sample tables with small-data plans, then on the edge-case tables with large-data plans."""
    data_dir, conf = (
        (small_data, {}) if request.param == "sample" else (odd_data, LARGE_DATA_CONF)
    )
    with configured(spark, conf):
        yield data_dir


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with small-data plans and once with large-data plans."""
    with configured(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
