"""Daily pipeline: run ingestion, the end-of-day load and the analytical job in order."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tickloom.plans.ingestion import ingest_new_files
from tickloom.plans.merge import merge_events
from tickloom.plans.publishing import find_affected_dates, publish_enriched_quotes
from tickloom.runtime.journal import SUCCESS, Journal
from tickloom.sources.archive import open_lake
from tickloom.sources.lake import Load
from tickloom.sources.landing import Landing
from tickloom.sources.store import MarketStore

INGEST = "ingest"
LOAD = "end_of_day_load"
PUBLISH = "publish"


def open_run_journal(spark: SparkSession, output_folder: str) -> Journal:
    """Open the journal that tracks stage status for daily runs writing to ``output_folder``."""
    return Journal(spark, f"{output_folder}/status/daily_run")


def run_daily(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    landing_dates: Sequence[date] | None = None,
) -> MarketStore:
    """Process the files that landed on ``landing_dates`` (default: all) into enriched quotes.

    Each stage reads the previous stage's output, and a failure stops the downstream stages. All
    stages are incremental: ingestion picks up new files, the load merges their events into the
    store, and publishing recomputes the affected dates. The same call therefore handles the daily
    increment, a restart after an interruption, and restatement for late-arriving data.
    """
    lake = open_lake(spark, output_folder)
    store = MarketStore(spark, output_folder)
    journal = open_run_journal(spark, output_folder)

    def merge_loads(pending_loads: list[Load]) -> None:
        merge_events(lake.read_loads(pending_loads), store)

    def publish_affected_dates(pending_loads: list[Load]) -> None:
        dates = {day for load in pending_loads for day in load.trade_dates}
        publish_enriched_quotes(store, find_affected_dates(store, dates, dates))

    with journal.track(INGEST):
        ingest_new_files(Landing(spark, landing_folder), lake, landing_dates)
    loads = lake.loads()
    _process_pending_loads(journal, LOAD, loads, merge_loads)
    _process_pending_loads(journal, PUBLISH, loads, publish_affected_dates)
    return store


def _process_pending_loads(
    journal: Journal,
    stage: str,
    loads: list[Load],
    run_stage: Callable[[list[Load]], None],
) -> None:
    """Call ``run_stage`` on the loads added since the stage's last successful run."""
    last_success = journal.latest(SUCCESS).get(stage)
    high_water_mark = last_success.details["through_load"] if last_success else 0
    if pending_loads := [load for load in loads if load.number > high_water_mark]:
        with journal.track(
            stage, through_load=max(load.number for load in pending_loads)
        ):
            run_stage(pending_loads)
