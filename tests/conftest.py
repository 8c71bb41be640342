import os
import tempfile

import pytest

from dinewell.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dinewell-tests", shuffle_partitions=4)
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dinewell-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dinewell-test-")
