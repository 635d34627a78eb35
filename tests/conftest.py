import os

import pytest

from staffbook.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("local[4]", shuffle_partitions=8, app_name="staffbook-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
