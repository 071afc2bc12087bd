import os
import sys
import time

import pytest

from stormlake.session import local_session

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    yield local_session(app="stormlake-tests", cores=4, shuffle_partitions=4)


@pytest.fixture()
def tables(tmp_path, spark):
    """Write small made-up tables into a fresh folder laid out like the landed tables."""

    def write(**frames):
        for name, df in frames.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
