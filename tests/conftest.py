import os
from pathlib import Path

import pytest

from candlemill.session import build_session
from candlemill.sources.warehouse import Warehouse
from tests.samples import write_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Fail on codegen compilation errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler and per-session class loaders aren't worth their overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write small tables of edge-case values and rows, and return their path."""
    return write_edge_case_tables(DataFolder(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Return an empty folder for test-specific input tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
