import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from solemetrics.session import build_session, ensure_checkpoint_dir
    s = build_session(master="local[*]", app="solemetrics-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="solemetrics-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, taken from TEST_DATA_DIR."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="solemetrics-out-")
