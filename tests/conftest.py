import os
import tempfile

import pytest

from shelfcast.session import checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app_name="shelfcast-tests",
                            extra={"spark.driver.memory": "6g"})
    checkpoint_dir(session)  # a scratch folder only where the session names none
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shelfcast-test-")
