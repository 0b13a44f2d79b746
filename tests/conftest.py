import os

import pytest
from pyspark.sql import SparkSession

from loadcast.runtime import RECOMMENDED_SETTINGS
from tests import made_up

# The tests run thousands of tiny jobs, so runtime is dominated by overhead.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "4",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=RECOMMENDED_SETTINGS | SMALL_JOB_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def untrainable_dir(tmp_path_factory):
    """Write the dirty tables with no training rows or uploads, and return their directory."""
    tables = made_up.make_dirty_tables() | {"meter_day_train": [], "csv_uploads": []}
    return made_up.write_tables(tmp_path_factory.mktemp("untrainable"), tables)
