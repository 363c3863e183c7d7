import pytest

from chicane.operators.grouping import MAX_GROUP_ROWS_SETTING
from chicane.runtime import create_session
from chicane.sources.folders import Folder
from tests.championship import write_championship


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "sliced"])
def either_path(request, configure):
    """Run a test twice: with defaults, and with groups of over two rows treated as oversized."""
    if request.param == "sliced":
        configure(MAX_GROUP_ROWS_SETTING, 2)


@pytest.fixture(scope="session")
def championship(tmp_path_factory):
    """Return a data directory containing the synthetic championship dataset."""
    return write_championship(tmp_path_factory.mktemp("championship"))
