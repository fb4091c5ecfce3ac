import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidepool.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    s = build_session("tidepool-tests", master="local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tidepool-tests-")
        s.sparkContext.setCheckpointDir(folder)
        s.conf.set("spark.checkpoint.dir", folder)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch(spark):
    from tidepool.session import fresh_dir
    return fresh_dir(spark, "test")
