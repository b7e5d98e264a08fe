import os
from uuid import uuid4

import pytest

from kerbledger.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Europe/Dublin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


@pytest.fixture(params=["odd rows", "sample tables"])
def either_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd rows" else f"{data_root}/sf0.1"
