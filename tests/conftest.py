import os
import tempfile

import pytest

from mercadata.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="mercadata-test-")
    session = build_session("local[4]", "mercadata-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work + "/shared",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def data_dirs() -> list[str]:
    return [f"{data_root()}/sf0.01", f"{data_root()}/sf0.1", f"{data_root()}/odd"]
