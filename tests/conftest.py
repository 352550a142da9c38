import os
import tempfile

import pytest

from stallwise.session import get_spark


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stallwise-tests-")
    s = get_spark("local[4]", "stallwise-tests", shuffle_partitions=8,
                  extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                         "spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stallwise-case-")
