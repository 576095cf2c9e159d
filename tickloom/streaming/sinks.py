"""Parquet streaming sinks. Each is idempotent because Spark can replay a batch on restart."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.scratch import staged
from tickloom.sources.store import DatePartitionedTable, create_empty_df
from tickloom.streaming.job import StreamJob

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by trade date, then by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any output from a previous attempt at the same batch."""
        (
            df.select(*self.schema.names, F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trade_dt", "batch_id")
            .parquet(self.path)
        )

    def read(
        self,
        dates: Collection[date | None] | None = None,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read the table, with optional filters on trade date and ``batch_id < before_batch``."""
        partition_dirs = set(HadoopFileSystem(self.spark, self.path).names(self.path))
        if dates is not None:
            partition_dirs &= {f"trade_dt={day or _NULL_PARTITION}" for day in dates}
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in sorted(partition_dirs)))
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df.select(*self.schema.names)


def upsert_batch(
    table: DatePartitionedTable,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    delete_if: Column | None = None,
) -> None:
    """Upsert one row per key, deleting keys whose change record matches ``delete_if``."""
    with staged(changes_df) as staged_df:
        upserts_df = staged_df if delete_if is None else staged_df.where(~delete_if)
        table.upsert(staged_df, key_cols, lambda _: upserts_df)


def create_upsert_job(
    aggregates_df: DataFrame, key_cols: Sequence[str], job_dir: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregation, rewriting only changed date partitions."""
    table = DatePartitionedTable(
        aggregates_df.sparkSession,
        f"{job_dir}/table",
        aggregates_df.schema,
        file_order=["symbol"],
    )
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda changes_df, _: upsert_batch(table, changes_df, key_cols)
    )
    return StreamJob(table.spark, job_dir, writer, table.read)


@dataclass(frozen=True)
class SnapshotTable:
    """A small table that is fully rewritten on each write, alternating between two directories.

    A version is committed by its ``_VERSION`` marker, so writes never touch the current version.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame) -> None:
        version = self._version() + 1
        snapshot_dir = f"{self.path}/{version % 2}"
        df.write.mode("overwrite").parquet(snapshot_dir)
        HadoopFileSystem(self.spark, snapshot_dir).write_text(
            f"{snapshot_dir}/_VERSION", str(version)
        )

    def read(self) -> DataFrame:
        if (version := self._version()) < 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{version % 2}")

    def _version(self) -> int:
        fs = HadoopFileSystem(self.spark, self.path)
        markers = filter(fs.exists, (f"{self.path}/{slot}/_VERSION" for slot in (0, 1)))
        return max((int(fs.read_text(marker)) for marker in markers), default=-1)


def create_snapshot_job(aggregates_df: DataFrame, job_dir: str) -> StreamJob:
    """Create a job that writes a full snapshot of a low-cardinality aggregation on each batch."""
    table = SnapshotTable(
        aggregates_df.sparkSession, f"{job_dir}/table", aggregates_df.schema
    )
    writer = aggregates_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.write(batch_df))
    return StreamJob(table.spark, job_dir, writer, table.read)
