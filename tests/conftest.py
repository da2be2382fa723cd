import tempfile

import pytest

from abunda.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="abunda-tests-"))
    yield session


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="abunda-tests-out-")
