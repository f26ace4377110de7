"""Shared fixtures for the Spark session and test directories."""

import os

import pytest

from fleetloom.session import build_session
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.schemas import LANDED_SCHEMAS
from tests.support.awkward import land_edge_case_rows
from tests.support.landing import Landing, rows

# The suite runs thousands of tiny queries, so startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Results must not depend on the JVM charset or the session time zone.
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the root of the sample landing directories sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a shared landing directory of edge-case rows. Tests must treat it as read-only."""
    edge_case_landing = Landing(tmp_path_factory.mktemp("awkward"))
    land_edge_case_rows(edge_case_landing, LANDED_SCHEMAS)
    return edge_case_landing.path


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def run(spark, landing, warehouse):
    """Return a helper that runs a job from the test's landing directory into its warehouse."""
    return lambda job, **options: job(
        spark, landing.path, warehouse.root.path, **options
    )


@pytest.fixture
def report(spark, landing):
    """Return a helper that runs a read-only job on the landing data and collects the given columns."""
    return lambda job, *columns, **options: rows(
        job(spark, landing.path, **options), *columns
    )
