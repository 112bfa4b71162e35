import os
import time

import pytest

from quarterbook.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the system time zone, but expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the tables generated at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a data directory of small tables filled with edge-case values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Run on both the generated and the edge-case data, the latter with auto-broadcast disabled."""
    if request.param == "generated":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("without_broadcast")
    return awkward_dir


@pytest.fixture
def out(tmp_path):
    """Return a temporary output directory for a job."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcast(configure):
    """Disable auto-broadcast joins so that lookups run as they would on a large dimension table."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
