"""Tests that each predefined query matches its SQL definition.

There are many small cases, so each test runs its cases concurrently in separate Spark sessions.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seatwise.plans.definitions import queries, sql_definitions
from tests.comparison import assert_matches_sql

QUERIES = queries()
DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def check(spark, request):
    """Yield a function that awaits one case. A test's first call submits all its selected cases."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}

    def run_case(name: str, folder: str, spark_conf: dict[str, str]) -> None:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(QUERIES[name](session, folder), DEFINITIONS[name], folder)

    def wait_for_case(
        case: pytest.Item, folder: str, spark_conf: dict[str, str]
    ) -> None:
        for item in request.session.items:
            if item.function is case.function and item not in futures:
                futures[item] = pool.submit(
                    run_case, item.callspec.params["name"], folder, spark_conf
                )
        futures[case].result()

    yield wait_for_case
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_sql_definitions_handle_empty_tables(spark, empty_folder, name):
    df = QUERIES[name](spark, empty_folder)
    assert (
        df.where("violating_rows > 0") if name == "constraint_report" else df
    ).isEmpty()
