import os

import pytest

from tests.awkward_bank import make_tables, write_tables
from tests.support import LARGE_DATA_CONF, settings
from transfer_risk.session import start_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Differs from both UTC and the bank's time zone, and has a DST transition within the data's date range.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_bank():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward_bank"), make_tables())


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield
