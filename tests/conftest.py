import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import PipelineHarness
from tillflow.session import STARTUP_CONFIG, apply_defaults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    config = STARTUP_CONFIG | {
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = SparkSession.builder.master("local[*]").config(map=config).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    apply_defaults(session)
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture
def inbox(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def started_cases():
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_cases):
    """Provide a runner that calls ``check(session, **parameters)`` for the current parametrized test case.

    Small Spark jobs spend most of their time waiting, so the first case submits all selected cases to run
    concurrently, each in its own session.
    """
    pool, futures = started_cases

    def run(check) -> None:
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        futures[request.node].result()

    return run
