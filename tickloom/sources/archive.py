"""Read a market archive: a directory with one Parquet table per pipeline stage.

``csv_lines`` and ``json_lines`` hold raw feed lines, ``common_events`` the event lake, and
``eod_trades`` and ``eod_quotes`` the corrected records. Each is stored as ``<name>.parquet``. The
daily run writes the last three in this layout, so reports can run directly on its output directory.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import is_in_dates
from tickloom.operators.calendar import trade_dates
from tickloom.sources.feeds import FEEDS
from tickloom.sources.lake import EventLake
from tickloom.sources.store import DatePartitionedTable, MarketStore, get_table_path


class StaticHistory:
    """A static DataFrame that can be read by date like a :class:`DatePartitionedTable`."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._rows = rows

    def dates(self) -> list[date]:
        return self._dates

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        return (
            self._rows
            if dates is None
            else self._rows.where(is_in_dates("trade_dt", dates))
        )

    @cached_property
    def _dates(self) -> list[date]:
        return trade_dates(self._rows)


History = DatePartitionedTable | StaticHistory


def open_trades(spark: SparkSession, archive: str) -> History:
    """Open the archived trades for jobs that read only selected dates."""
    table = MarketStore(spark, archive).trades
    return (
        table
        if table.has_date_folders()
        else StaticHistory(read_trades(spark, archive))
    )


def open_quotes(spark: SparkSession, archive: str) -> History:
    """Open the archived quotes for jobs that read only selected dates."""
    table = MarketStore(spark, archive).quotes
    return (
        table
        if table.has_date_folders()
        else StaticHistory(read_quotes(spark, archive))
    )


def open_lake(spark: SparkSession, archive: str) -> EventLake:
    """Open the archive's event lake for jobs that append to it or read it incrementally."""
    return EventLake(spark, get_table_path(archive, "common_events"))


def read_trades(spark: SparkSession, archive: str) -> DataFrame:
    return _read(spark, archive, "eod_trades", schemas.TRADE_SCHEMA)


def read_quotes(spark: SparkSession, archive: str) -> DataFrame:
    return _read(spark, archive, "eod_quotes", schemas.QUOTE_SCHEMA)


def read_records(spark: SparkSession, archive: str) -> DataFrame:
    """Return the union of trades and quotes, with nulls in the value columns that do not apply."""
    quotes = read_quotes(spark, archive)
    return read_trades(spark, archive).unionByName(quotes, allowMissingColumns=True)


def read_events(spark: SparkSession, archive: str) -> DataFrame:
    return _read(spark, archive, "common_events", schemas.EVENT_SCHEMA)


def read_lines(
    spark: SparkSession, archive: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Read the raw lines of ``feeds`` as ``feed, landing_dt, file_path, line``."""
    feed_dfs = (
        _read(spark, archive, f"{feed}_lines", schemas.LINE_SCHEMA).withColumn(
            "feed", F.lit(feed)
        )
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, feed_dfs).select(
        "feed", "landing_dt", "file_path", "line"
    )


def _read(
    spark: SparkSession, archive: str, table_name: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(archive, table_name))
        .select(*schema.names)
    )
