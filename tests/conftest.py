"""Shared fixtures for the Spark session, input tables and cached query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from protkin.plans.catalog import QUERIES
from protkin.session import build_session
from protkin.sources.store import TableStore
from tests import odd_tables
from tests.support import Record, collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 8,
            "spark.ui.showConsoleProgress": False,
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "given": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **odd_tables.build_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


class QueryResultCache:
    """Run each named query once per dataset with default parameters and cache its rows.

    Small queries leave most cores idle, so results are prefetched in a thread pool.
    """

    def __init__(self, spark: SparkSession, data_dirs: dict[str, str]) -> None:
        self._spark, self._data_dirs = spark, data_dirs
        self._started: dict[tuple[str, str], Future[list[Record]]] = {}
        self.threads = ThreadPoolExecutor(4)

    def start(self, name: str, data: str) -> Future[list[Record]]:
        if (name, data) not in self._started:
            self._started[name, data] = self.threads.submit(
                lambda: collect_rows(QUERIES[name](self._spark, self._data_dirs[data]))
            )
        return self._started[name, data]

    def __call__(self, name: str, data: str) -> list[Record]:
        return self.start(name, data).result()


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[QueryResultCache]:
    cache = QueryResultCache(spark, data_dirs)
    yield cache
    cache.threads.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark: SparkSession, tmp_path: os.PathLike) -> TableStore:
    return TableStore(spark, os.path.join(tmp_path, "store"))
