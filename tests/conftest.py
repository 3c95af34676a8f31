"""Shared SparkSession and source data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starwright.runtime.session import build_session
from tests.comparison import Result, collect
from tests.odd_rows import write_empty_source, write_edge_case_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny plans gain nothing from the JVM's slow optimizing (C2) compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic plans at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    source = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_source(source)
    return source


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    source = str(tmp_path_factory.mktemp("empty"))
    write_empty_source(source)
    return source


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def data(request) -> str:
    """Return the source folder for a test case generated by `parametrize_queries`."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Submit the module's selected `parametrize_queries` cases to a thread pool.

    Cases run concurrently because a single small query leaves cores idle.
    """

    def run_query(query, source_path: str) -> Result:
        return collect(query(spark.newSession(), source_path))

    cases = [
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["data"]),
        )
        for item in request.session.items
        if item.path == request.path and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data) -> Result:
    return started_queries.pop((query, data)).result()
