"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest

from lessonlens.operators.skew import SKEW_THRESHOLD_SETTING
from lessonlens.session import build_session
from lessonlens.sources.store import ParquetStore
from tests import worked_example
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_inputs

# Compilation dominates runtime on small inputs, so limit JIT compilation and cache compiled code.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset shifts both day and hour boundaries, exposing time zone bugs.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark, request):
    """Set a Spark config option for the duration of one test."""

    def set_conf(key, value):
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def crowded(setting):
    """Treat any key with more than 12 rows as skewed."""
    setting(SKEW_THRESHOLD_SETTING, "12")


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
