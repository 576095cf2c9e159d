"""Compact the lake's many small appended files so that daily jobs scan less data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from tickloom.plans.checks import require_same_counts
from tickloom.sources.lake import EventLake

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("trade_dt", "partition")
_SORT_COLUMNS = (*_PARTITION_COLUMNS, "symbol", "event_tm")


def compact_lake(lake: EventLake, trade_dates: Sequence[date] | None = None) -> str:
    """Rewrite the lake partitioned by trade date and record type, sorted by symbol and time.

    The first compaction must cover the whole lake; later ones can be limited to ``trade_dates``.
    The new files replace the old ones only if the row counts match. The old files are not deleted:
    they remain in the returned backup directory until their owner removes it.
    """
    lake.recover()
    if lake.is_stream_output():
        raise ValueError(
            f"{lake.root} belongs to a stream, which would lose track of its files"
        )
    if trade_dates is not None and not lake.is_dated():
        raise ValueError(
            f"{lake.root} has no folders by date yet, so compact all of it"
        )
    events = lake.read(trade_dates)
    (
        # Malformed and duplicate records tie on every column; split them by source row index.
        events.withColumn("_place", F.col("_metadata.row_index"))
        .repartitionByRange(*_SORT_COLUMNS, "_place")
        .drop("_place")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*_PARTITION_COLUMNS)
        .parquet(lake.successor)
    )
    require_same_counts(
        events, EventLake(lake.spark, lake.successor).read(), _PARTITION_COLUMNS
    )
    backup_dir = lake.switch_to_successor(trade_dates)
    log.info("compacted %s; its old files are kept in %s", lake.root, backup_dir)
    return backup_dir
