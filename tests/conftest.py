"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from quayside import Feed, Warehouse, build_session
from quayside.operators.broadcasts import BROADCAST_LIMIT_CONF
from quayside.session import create_small_dataframe
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with task retries and a daylight saving time zone, which must not affect any result."""
    spark_conf = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("quayside-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the raw data directory, preferring the dataset with injected nulls and duplicates if it exists."""
    return (
        data_folder("odd")
        if Path(data_folder("odd")).is_dir()
        else data_folder("sf0.01")
    )


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def feed(spark: SparkSession) -> Feed:
    return Feed(Warehouse.scratch(spark), "works", "ops")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def broadcast_limit(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the maximum measured size at which the library broadcasts a DataFrame."""
    yield lambda size: spark.conf.set(BROADCAST_LIMIT_CONF, size)
    spark.conf.unset(BROADCAST_LIMIT_CONF)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest,
    no_broadcast: None,
    broadcast_limit: Callable[[int], None],
) -> str:
    """Run a test with both join strategies: broadcast (small loads) and shuffle (large loads)."""
    if request.param == "shuffle":
        broadcast_limit(-1)
    return request.param
