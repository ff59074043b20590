import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(scale: str) -> str:
    """Folder of the Parquet tables at one scale; TEST_DATA_DIR names the folder holding them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from basketflow.session import local_session

    session = local_session("basketflow-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()
