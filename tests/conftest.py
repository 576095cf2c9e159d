import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_archive
from tickloom import settings
from tickloom.sources.lake import EventLake
from tickloom.sources.store import MarketStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = settings.start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "4000",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with thresholds low enough that small inputs hit large-data code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "32")
    session.conf.set(settings.MIN_SLICE_ROWS.key, "2")
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, "0")
    session.conf.set(settings.MAX_TASK_CELLS.key, "40")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> EventLake:
    return EventLake(spark, str(tmp_path / "lake"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> MarketStore:
    return MarketStore(spark, str(tmp_path / "store"))
