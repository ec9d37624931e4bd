import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session("local[4]", "tessera-tests", 4,
                            {"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.driver.memory": "6g"})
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
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
