"""Fixtures shared by all tests."""

import os

import pytest

from tests.support import settings
from wakeline.config import MIN_SLICE_ROWS
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture
def sliced(spark):
    """Force slicing on small inputs to exercise the code path used on a cluster for vessels with the most rows."""
    with settings(spark, {MIN_SLICE_ROWS.name: 1}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def whole_or_sliced(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"
