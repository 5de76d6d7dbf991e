"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from eventlake.session import build_session
from eventlake.sources.lake import Lake
from tests import samples
from tests.building import Topic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "eventlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Generated code runs only once here, so full JIT optimisation costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # A half-hour offset with daylight saving exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path / "topic")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs keep multiple shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_root():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session", params=["typical", "awkward", "empty"])
def extracts(request, data_root, tmp_path_factory):
    """Return a directory of realistic, edge-case or empty extracts."""
    if request.param == "typical":
        return str(data_root / "sf0.01")
    data_dir = tmp_path_factory.mktemp(request.param)
    samples.write_extracts(
        data_dir,
        samples.generate_edge_case_tables() if request.param == "awkward" else {},
    )
    return str(data_dir)
