"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds the generated table sets
(``sf0.001``, ``sf0.01``, ``sf0.1`` and the small ``odd`` set with NULLs,
repeated rows and repeated keys).
"""

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from casewise.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="casewise-test-")
    session = build_session("local[*]", shuffle_partitions=8, app="casewise-tests",
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("odd table set not present")
    return path
