import os
import tempfile

import pytest

from nightwatt.session import WAREHOUSE_CONF, build_session
from nightwatt.sources.store import TableStore


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir():
    return data_root()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="nightwatt-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]", "nightwatt-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               WAREHOUSE_CONF: os.path.join(scratch, "store"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
