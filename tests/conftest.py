import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from triplegraph.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="triplegraph-tests-")
    session = build_session(
        "local[4]", 8, driver_memory="8g", **{"spark.checkpoint.dir": checkpoints}
    )
    session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
