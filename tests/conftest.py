"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from kerbflow.session import build_session
from kerbflow.sources.catalog import load_zones
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "kerbflow-tests",
        master="local[4]",
        settings={
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory):
    """A small, crowded and very dirty town that is made up for the tests."""
    return made_up.write_dataset(tmp_path_factory.mktemp("town"), made_up.town())


@pytest.fixture(scope="session")
def town_zones(spark, town_dir):
    return load_zones(spark, town_dir)
