"""Shared fixtures: a Spark session and two sets of input tables."""

import os

import pytest

from sitevec.session import build_session
from sitevec.sources.outputs import Outputs
from tests import awkward_tables
from tests.support import InputTables, write_tables


@pytest.fixture(scope="session")
def spark():
    # A half-hour UTC offset exposes any result that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Input tables that resemble production data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Edge-case tables with nulls, ties, duplicates and a hot key covering a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))
