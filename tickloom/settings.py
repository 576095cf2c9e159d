"""Tuning settings read from the Spark configuration, and SparkSession setup for library jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkConf
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate minimum number of rows per slice when splitting an ordered group.
MIN_SLICE_ROWS = Setting("spark.tickloom.minSliceRows", 200_000)

# Ordered groups are partitioned so that each task sorts at most this many rows on average.
MAX_TASK_ROWS = Setting("spark.tickloom.maxTaskRows", 500_000)

# A lookup table is broadcast only if its measured size is at most this many bytes.
MAX_BROADCAST_BYTES = Setting("spark.tickloom.maxBroadcastBytes", 64 * 1024 * 1024)

# Maximum number of matrix or array elements that a single task holds in memory.
MAX_TASK_CELLS = Setting("spark.tickloom.maxTaskCells", 4_000_000)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams checkpoint a few small DataFrames per micro-batch; clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders would force those classes to be recompiled on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Otherwise date filters are pushed down to Parquet via Java's legacy calendar, which has gaps.
    "spark.sql.datetime.java8API.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even when it is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams never drop late rows, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, using library defaults for configs that are not already set."""
    conf = SparkConf()
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the values this changed on exit."""
    original_values = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_values[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_values[key])
