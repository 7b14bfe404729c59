import pytest

from bankflow.session import build_session
from bankflow.sources.landing import Landing
from bankflow.sources.scratch import clear_scratch
from bankflow.sources.warehouse import Warehouse
from tests.odd_extract import write_edge_case_extract
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone with daylight saving, so time-zone-dependent jobs fail their tests."""
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture
def large(spark):
    with as_if_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice, to cover both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("large")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing zone"))


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("empty"), scale=0)
