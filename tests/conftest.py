import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from panelworks.session import build_session
from tests.builders import write_edge_case_tables, write_tables

TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["tables", "awkward_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def running_queries(request, spark, any_tables):
    """Run the queries of all selected tests that use ``result`` in a thread pool, since small jobs are mostly idle."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    queries = [
        params["query"]
        for params in test_params
        if request.getfixturevalue(params["any_tables"]) == any_tables
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda fn=query: fn(spark, any_tables).collect())
        for query in dict.fromkeys(queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the collected rows of the test's ``query`` run against ``any_tables``."""
    return running_queries[query].result()


@pytest.fixture
def settings(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small test partitions are not merged into one."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def restore_log_level():
    """Reset the library's log level after the test, since the CLI changes it."""
    yield
    logging.getLogger("panelworks").setLevel(logging.NOTSET)
