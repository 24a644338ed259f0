"""Shared Spark session and data directory fixtures."""

import pytest
from pyspark.sql import SparkSession

from crossledger.operators.skew import BROADCAST_SETTING
from crossledger.session import build_session
from crossledger.storage.loads import BUCKETS_SETTING
from tests import worked_example
from tests.awkward import generate_edge_case_tables
from tests.support import sample_data_dir
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # The suite runs hundreds of short jobs, which don't benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            BUCKETS_SETTING: "3",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with minimal broadcast limits, to simulate large inputs, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a data directory in which every table except ``region_set`` is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        region_set=[("v11c", 1, "north"), ("v12", 1, "north")],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
