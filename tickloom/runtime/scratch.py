"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime.files import HadoopFileSystem
from tickloom.settings import applied

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

_WRITE_CONFIG = {
    # The materialised table replaces its upstream shuffle files, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: they are held off-heap and copied to the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Narrow rows compress so well that a default-sized row group is too large for one read task.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to local disk only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the checkpoint folder and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, retaining lineage to recover from executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def written(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write to Parquet, which is compressed and has a known size."""
    return _materialise_to_parquet(rows, new_workspace(rows.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`written` whose tables are deleted on successful exit."""
    checkpoint_folder = get_checkpoint_folder(spark)
    with HadoopFileSystem(spark, checkpoint_folder).temporary_folder(
        checkpoint_folder
    ) as folder:
        yield lambda rows: _materialise_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` as a temporary Parquet table that is deleted on successful exit."""
    with working_tables(rows.sparkSession) as materialise:
        yield materialise(rows)


def _materialise_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    with applied(rows.sparkSession, _WRITE_CONFIG):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
