import os
import tempfile

import pytest

from rivulet.session import local_session


def data_dir(scale: str) -> str:
    """Folder of tables for ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="rivulet-tests", cores=8, shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir() and not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return s


@pytest.fixture()
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
