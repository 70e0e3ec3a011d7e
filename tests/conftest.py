"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import pytest

from stockcast.session import build_session
from stockcast.sources.store import Outputs
from tests import odd_tables
from tests.support import sample_dir, override_spark_conf, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the directory of realistic sample tables for twenty shops."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write schema-valid edge-case tables for a few shops and return their directory."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_input_tables()
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large-data plans."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, conf):
        yield
