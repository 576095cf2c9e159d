"""End-of-day load: build corrected trade and quote tables from the event lake."""

from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.calendar import trade_dates
from tickloom.operators.versions import get_latest_versions, select_loadable_versions
from tickloom.plans.merge import merge_versions
from tickloom.runtime.concurrency import map_concurrently
from tickloom.runtime.journal import SUCCESS, Journal
from tickloom.schemas import QUOTE, TRADE
from tickloom.sources.lake import EventLake
from tickloom.sources.store import MarketStore


def load_table(
    lake: EventLake,
    store: MarketStore,
    rec_type: str,
    dates: Sequence[date] | None = None,
    replace: bool = False,
) -> None:
    """Load the latest version of each ``rec_type`` record; see :func:`load_end_of_day`."""
    table = store.table_of_type[rec_type]
    versions = select_loadable_versions(
        lake.read(dates).where(F.col("partition") == rec_type)
    )
    if replace:
        table.replace_dates(
            get_latest_versions(versions.select(*table.schema.names)), len(dates)
        )
    else:
        merge_versions(versions, table)


def load_end_of_day(
    lake: EventLake,
    store: MarketStore,
    dates: Sequence[date] | None = None,
    replace: bool = False,
) -> None:
    """Load the trades and quotes for ``dates`` (default: all), leaving other dates unchanged.

    Records are upserted by default, because the lake may hold only a few late-arriving rows for a
    stored date. With ``replace``, the date partitions are overwritten using only the lake's data,
    and ``dates`` is required.
    """
    if replace and dates is None:
        raise ValueError("name the dates to be replaced")
    load_record_type = partial(load_table, lake, store, dates=dates, replace=replace)
    map_concurrently(store.spark, (TRADE, QUOTE), load_record_type)


class EndOfDayBackfill:
    """Backfill that loads one date at a time, oldest first, and can resume from its journal."""

    def __init__(self, lake: EventLake, store: MarketStore):
        self.lake = lake
        self.store = store
        self.journal = Journal(store.spark, f"{store.root}/status/end_of_day")

    def remaining_dates(self) -> list[date]:
        completed_steps = self.journal.latest(SUCCESS)
        dates = trade_dates(select_loadable_versions(self.lake.read()))
        return [day for day in dates if str(day) not in completed_steps]

    def run(self, max_dates: int | None = None) -> list[date]:
        """Load the remaining dates, up to ``max_dates`` if given, and return the dates loaded.

        A date is complete once both of its tables are written. Reloading a date replaces any
        records written by an interrupted run.
        """
        run_number = 1 + max(
            (entry.details["run_nb"] for entry in self.journal.entries), default=0
        )
        dates = self.remaining_dates()[:max_dates]
        with self.lake.split_by_date(dates) as partitioned_lake:
            for day in dates:
                with self.journal.track(str(day), run_nb=run_number):
                    load_end_of_day(partitioned_lake, self.store, [day])
        return dates

    def report(self) -> DataFrame:
        """Return the latest run number, status and current row counts for each started date."""
        entries = self.journal.latest().values()
        statuses = pa.table(
            {
                "trade_dt": pa.array(
                    [date.fromisoformat(e.step) for e in entries], pa.date32()
                ),
                "run_nb": pa.array([e.details["run_nb"] for e in entries], pa.int32()),
                "status": pa.array([e.status for e in entries], pa.string()),
            }
        )
        records_by_date = self.store.records().groupBy("trade_dt")
        row_counts = records_by_date.agg(
            F.count_if(F.col("rec_type") == TRADE).alias("trade_rows"),
            F.count_if(F.col("rec_type") == QUOTE).alias("quote_rows"),
        )
        report = self.store.spark.createDataFrame(statuses).join(
            row_counts, "trade_dt", "left"
        )
        return report.fillna(0, ["trade_rows", "quote_rows"])
