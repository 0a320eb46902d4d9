import os
from pathlib import Path

import pytest

from tests.support.sources import write_dirty_copy
from tillhouse.plans.warehouse import Lake
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, so the optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a large UTC offset to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """Return a directory of source tables large enough to evaluate estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Small source tables with added nulls, blanks, repeats and hot keys."""
    return write_dirty_copy(data_dir / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
