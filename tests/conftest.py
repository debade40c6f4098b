"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.city import write_edge_case_dataset
from tests.support.rows import write_tables
from tests.support.session import configured
from wardwatch import settings

# The JVM's optimizing JIT compiler costs more time than it saves on thousands of tiny queries.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale code paths on small inputs: no broadcasts, salted keys, split cells."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        settings.BROADCAST_BYTES.key: 0,
        settings.ROWS_PER_SLICE.key: 5,
        settings.ROWS_PER_FILE.key: 40,
        settings.POINTS_PER_CELL.key: 6,
        settings.POINTS_PER_TILE.key: 12,
        settings.EDGES_PER_TASK.key: 20,
    }
    with configured(spark, overrides):
        yield
