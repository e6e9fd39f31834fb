import os

import pytest

from panelcast.session import build_session
from panelcast.sources.workspace import Workspace
from tests import awkward
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch unintended shifts of wall-clock dates and times.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_tables():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def spread_out(spark):
    for key, value in NO_COALESCE_OR_BROADCAST_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in NO_COALESCE_OR_BROADCAST_CONF:
        spark.conf.unset(key)
