import os
import tempfile

import pytest

from anchorwin.session import get_spark


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="anchorwin-test-ckpt-")
    out = tempfile.mkdtemp(prefix="anchorwin-test-out-")
    session = get_spark("local[4]", "anchorwin-tests", shuffle_partitions=4,
                        extra={"spark.checkpoint.dir": ckpt, "spark.anchorwin.outputDir": out,
                               "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
