import os
from datetime import date

import pytest

from seatwise import build_session
from tests.awkward_book import generate_edge_case_dataset
from tests.builders import write_input_folder
from tests.comparison import CLUSTER_PLAN_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            # The tests run many tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    originals = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_PLAN_CONF)


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_input_folder(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_dataset(1, date(2025, 3, 15))
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("empty"))
