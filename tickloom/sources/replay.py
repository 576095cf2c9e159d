"""Restore a market archive into working directories, in full or one batch at a time.

Use this to replay historical data through the jobs, for reprocessing or to test a change. Row
contents are never modified; only their storage layout and delivery timing change.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import to_micros
from tickloom.operators.calendar import trade_dates
from tickloom.runtime.concurrency import map_concurrently
from tickloom.runtime.files import HadoopFileSystem, create_file_stream_reader
from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import read_events, read_lines, read_quotes, read_trades
from tickloom.sources.feeds import FEEDS
from tickloom.sources.lake import EventLake
from tickloom.sources.landing import Landing
from tickloom.sources.store import DatePartitionedTable, MarketStore

_QUANTILE_ACCURACY = 100


def restore_landing(
    spark: SparkSession, archive: str, feeds: Sequence[str] = FEEDS
) -> Landing:
    """Restore the archived lines as text files in a new landing zone."""
    landing = Landing(spark, new_workspace(spark, "landing"))
    landing.restore(read_lines(spark, archive, feeds), feeds)
    return landing


def restore_lake(spark: SparkSession, archive: str) -> EventLake:
    """Restore the archived events into a new event lake."""
    lake = EventLake(spark, new_workspace(spark, "lake"))
    lake.replace(read_events(spark, archive))
    return lake


def restore_store(spark: SparkSession, archive: str) -> MarketStore:
    """Restore the archived trades and quotes into a new store, partitioned by trade date."""
    store = MarketStore(spark, new_workspace(spark, "store"))

    def restore_table(table: DatePartitionedTable) -> None:
        df = (read_trades if table is store.trades else read_quotes)(spark, archive)
        table.replace_dates(df, n_dates=len(trade_dates(df)), n_rows=df.count())

    map_concurrently(spark, (store.trades, store.quotes), restore_table)
    return store


def replay_landing(spark: SparkSession, archive: str) -> tuple[Landing, Iterator[date]]:
    """Return an empty landing zone and an iterator that publishes one date's files per step."""
    source = Landing(spark, new_workspace(spark, "landing"))
    source.restore(read_lines(spark, archive), keep_files_apart=True)
    target = Landing(spark, new_workspace(spark, "landing"))
    fs = HadoopFileSystem(spark, target.root)
    dates_by_path = {
        path: day for feed in FEEDS for path, day in source.folders(feed).items()
    }

    def publish_by_date() -> Iterator[date]:
        for day in sorted(set(dates_by_path.values())):
            for path in (path for path in dates_by_path if dates_by_path[path] == day):
                fs.publish(f"{source.root}/{path}", f"{target.root}/{path}")
            yield day

    return target, publish_by_date()


def replay_rows(
    df: DataFrame, time_column: str, n_batches: int = 3
) -> tuple[DataFrame, Iterator[int]]:
    """Return an empty stream and an iterator that publishes one batch of ``df`` to it per step.

    Batches are roughly equal in size and ordered by ``time_column`` ascending, nulls first. Rows
    within a batch are unordered.
    """
    spark = df.sparkSession
    time_micros = to_micros(time_column)
    quantiles = [batch_id / n_batches for batch_id in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(time_micros, quantiles, _QUANTILE_ACCURACY)).first()[
            0
        ]
        or []
    )
    batch_id_expr = sum(
        (F.when(time_micros > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )

    workspace = new_workspace(spark, "replay")
    fs = HadoopFileSystem(spark, workspace)
    staging_dir = f"{workspace}/waiting"
    input_dir = f"{workspace}/delivered"
    df.withColumn("delivery", batch_id_expr).write.partitionBy("delivery").parquet(
        staging_dir
    )
    fs.make_folder(input_dir)

    def publish_batches() -> Iterator[int]:
        for batch_id in range(n_batches):
            fs.publish(f"{staging_dir}/delivery={batch_id}", f"{input_dir}/{batch_id}")
            yield batch_id

    reader = (
        create_file_stream_reader(spark)
        .schema(df.schema)
        .option("recursiveFileLookup", "true")
    )
    return reader.parquet(input_dir), publish_batches()
