import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _session_builder():
    from shelfwatch.session import build_session
    return build_session



def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = _session_builder()("local[*]", app_name="shelfwatch-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-")
