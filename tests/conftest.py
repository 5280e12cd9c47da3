import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from hostmetrics.catalog import QUERIES
from hostmetrics.session import PERIOD_HOURS_CONF, SLICE_ROWS_CONF, create_session
from tests.odd_data import write_edge_case_tables, write_tables

# The edge-case tables are processed with keys split into tiny slices, with short partition periods, and in a time zone
# whose daylight-saving gap contains some of their timestamps. None of these settings should affect the results.
EDGE_CASE_SETTINGS = {
    SLICE_ROWS_CONF: "100",
    PERIOD_HOURS_CONF: "2",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.codegen.fallback": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    session = create_session("hostmetrics-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_tables(empty_dir)
    return {
        "fleet": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["fleet", "odd"])
def dataset(request) -> str:
    return request.param


@pytest.fixture
def data_dir(data_dirs, dataset) -> str:
    return data_dirs[dataset]


@pytest.fixture(scope="session")
def query_results(
    request, spark, data_dirs
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Run the queries of all selected tests up front and concurrently, since Spark is mostly idle on small data."""

    def run_query(query: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        for key, value in EDGE_CASE_SETTINGS.items() if dataset == "odd" else ():
            session.conf.set(key, value)
        return QUERIES[query](session, data_dirs[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(
            (params["query"], params["dataset"]) for params in cases
        )
    }
    yield lambda query, dataset: futures[query, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query_results, query, dataset) -> pa.Table:
    """Return the result of the test's ``query`` on its dataset."""
    return query_results(query, dataset)
