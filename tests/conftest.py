import os
import tempfile

import pytest
from pyspark import SparkConf

from tripflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tripflow-tests-", dir="/tmp")
    session = build_session("local[4]", app_name="tripflow-tests", shuffle_partitions=4,
                            extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tripflow-run-", dir="/tmp")
