"""Ingest feed files from the landing zone into the event lake, and quarantine invalid lines."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.feeds import parse_lines, to_events
from tickloom.sources.lake import EventLake
from tickloom.sources.landing import Landing
from tickloom.sources.store import DatePartitionedTable, overwrite_date_partitions

log = logging.getLogger(__name__)


def ingest_new_files(
    landing: Landing,
    lake: EventLake,
    dates: Sequence[date] | None = None,
    files_per_load: int = 100_000,
) -> int:
    """Append the new files that landed on ``dates`` to the lake and return the file count.

    Files are tracked by path, so reruns are idempotent, but the same content under a new name is
    ingested again. A backlog is committed in batches of ``files_per_load`` files.
    """
    lake.recover()
    landed_files = landing.list_files(dates)
    n_files = 0
    while True:
        pending_files = landed_files.join(
            lake.ingested_files(), "file_path", "left_anti"
        )
        paths = [
            row.file_path
            for row in pending_files.orderBy("file_path").take(files_per_load)
        ]
        if paths:
            lake.append(to_events(landing.read_paths(paths)), paths)
        n_files += len(paths)
        if len(paths) < files_per_load:
            log.info("ingested %d files into %s", n_files, lake.root)
            return n_files


def rebuild_lake(
    landing: Landing, lake: EventLake, dates: Sequence[date] | None = None
) -> int:
    """Rebuild the lake from the files that landed on ``dates`` and return the file count.

    The new lake is built alongside the old one, which stays readable if the rebuild fails and is
    retained as a backup afterwards.
    """
    n_files = ingest_new_files(landing, lake.empty_successor(), dates)
    backup_path = lake.switch_to_successor()
    log.info("rebuilt %s; its old files are kept in %s", lake.root, backup_path)
    return n_files


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines routed to partition B, with their source and first reject reason."""
    rejected = parse_lines(lines).where(F.col("reject_reason").isNotNull())
    return rejected.select(
        "feed", "landing_dt", "file_path", F.col("line").alias("raw"), "reject_reason"
    )


def quarantine_lines(lines: DataFrame, path: str) -> DatePartitionedTable:
    """Write rejected lines partitioned by landing date, so exchanges can be asked to resend."""
    return overwrite_date_partitions(
        rejected_lines(lines), path, "landing_dt", ["feed", "file_path"]
    )
