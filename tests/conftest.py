import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders (required environment setting)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("vendorsnap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vendorsnap-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test's stored tables."""
    from vendorsnap.session import fresh_dir

    return fresh_dir(spark, "test")
