import os
import tempfile

import pytest
from pyspark import SparkConf

from loanfeed.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    conf = {}
    if not SparkConf().get("spark.checkpoint.dir", None):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="loanfeed-checkpoints-")
    session = build_session("local[4]", "loanfeed-tests", shuffle_partitions=8, conf=conf)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loanfeed-test-")
