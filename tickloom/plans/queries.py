"""Batch jobs that run against a market archive.

File-based jobs first restore their input from the archive into a new workspace, then read their
output back from that workspace and return it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import calendar_day
from tickloom.operators.calendar import TradingCalendar, trade_dates
from tickloom.plans import enrichment, ingestion, publishing, views
from tickloom.plans.daily_run import run_daily
from tickloom.plans.end_of_day import load_end_of_day
from tickloom.plans.merge import merge_events, preview_merge
from tickloom.plans.recovery import recover_lines
from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import (
    open_quotes,
    open_trades,
    read_events,
    read_lines,
    read_quotes,
    read_trades,
)
from tickloom.sources.feeds import to_events
from tickloom.sources.lake import EventLake
from tickloom.sources.replay import (
    replay_landing,
    restore_lake,
    restore_landing,
    restore_store,
)
from tickloom.sources.store import MarketStore


def ingest_csv_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the landed CSV files into events, routing invalid lines to partition B.

    Trades and quotes arrive with different schemas, which are unified for downstream jobs.
    """
    return to_events(restore_landing(spark, archive, ["csv"]).read(), ["csv"])


def ingest_json_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the landed JSON Lines files into events, routing invalid lines to partition B.

    A line with a missing or wrongly typed field is rejected rather than given a null price.
    """
    return to_events(restore_landing(spark, archive, ["json"]).read(), ["json"])


def ingest_market_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Build the event lake from both feeds for all landing dates and return its events.

    The lake retains every delivered version, so any downstream table can be rebuilt from it.
    """
    lake = EventLake(spark, new_workspace(spark, "lake"))
    ingestion.rebuild_lake(restore_landing(spark, archive), lake)
    return lake.read()


def append_landing_to_lake(spark: SparkSession, archive: str) -> DataFrame:
    """Return the restored lake after ingesting each landing date and then rerunning ingestion.

    A ledger of ingested files makes ingestion idempotent.
    """
    lake = restore_lake(spark, archive)
    landing, landing_dates = replay_landing(spark, archive)
    for _ in landing_dates:
        ingestion.ingest_new_files(landing, lake)
    ingestion.ingest_new_files(landing, lake)
    return lake.read()


def quarantine_bad_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine and return every line that ingestion rejects, with its source and reject reason.

    Send this output to an exchange when requesting a redelivery.
    """
    quarantine_path = new_workspace(spark, "quarantine")
    return ingestion.quarantine_lines(
        read_lines(spark, archive), quarantine_path
    ).read()


def eod_load(spark: SparkSession, archive: str) -> DataFrame:
    """Run the end-of-day load on the lake and return the union of the trade and quote tables.

    Only each record's latest correction is kept, so reports do not need to handle versions.
    """
    store = MarketStore(spark, new_workspace(spark, "store"))
    load_end_of_day(restore_lake(spark, archive), store)
    return store.records()


def eod_merge_preview(spark: SparkSession, archive: str) -> DataFrame:
    """Return the action that merging each lake record into the stored tables would take.

    A high number of stale or replayed rows should be investigated before merging.
    """
    trades = read_trades(spark, archive)
    quotes = read_quotes(spark, archive)
    return preview_merge(read_events(spark, archive), trades, quotes)


def eod_merge_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the lake into the stored trade and quote tables and return their union.

    Corrections arrive days late, after their trade date has already been loaded.
    """
    store = restore_store(spark, archive)
    merge_events(read_events(spark, archive), store)
    return store.records()


def trade_moving_average(spark: SparkSession, archive: str) -> DataFrame:
    """Return every trade with the trailing 30-minute average price of its symbol.

    The average is less volatile than the last price and is used to compute the close.
    """
    return enrichment.with_moving_average(read_trades(spark, archive)).select(
        "symbol",
        "exchange",
        "trade_dt",
        "event_tm",
        "event_seq_nb",
        "trade_pr",
        "mov_avg_pr",
    )


def prior_day_close(spark: SparkSession, archive: str) -> DataFrame:
    """Return the close per symbol and exchange, keyed by the next trading day.

    Quotes join to it on their own trade date to compute their price moves.
    """
    trades = read_trades(spark, archive)
    return enrichment.compute_prior_closes(
        trades, TradingCalendar.of(trades).prior_days()
    )


def quote_trade_union(spark: SparkSession, archive: str) -> DataFrame:
    """Return a consolidated tape of quotes and trades, with each trade's moving average.

    The tape shows all activity for a symbol in a common schema.
    """
    trades_with_avg = enrichment.with_moving_average(read_trades(spark, archive))
    return enrichment.build_consolidated_tape(
        read_quotes(spark, archive), trades_with_avg
    )


def enriched_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Return every quote with its last trade, moving average and price moves, without publishing.

    Use this to test a change or for one-off enrichment of historical data.
    """
    quotes = read_quotes(spark, archive)
    return enrichment.enrich_history(
        quotes, read_trades(spark, archive), trade_dates(quotes)
    )


def analytical_etl_for_date(
    spark: SparkSession, archive: str, run_date: date | None = None
) -> DataFrame:
    """Run the nightly job for ``run_date`` (default: latest) and return the published quotes.

    The job reads only two dates from the store, regardless of the length of the history.
    """
    store = restore_store(spark, archive)
    publishing.publish_enriched_quotes(
        store, [run_date] if run_date else store.quotes.dates()[-1:]
    )
    return store.enriched.read()


def analytical_etl_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the enriched quotes for the full history in one run and return them.

    Use this for the table's initial load or after its definition has changed.
    """
    table = MarketStore(spark, new_workspace(spark, "store")).enriched
    publishing.publish_history(
        read_quotes(spark, archive), read_trades(spark, archive), table
    )
    return table.read()


def restate_quote_analytics(spark: SparkSession, archive: str) -> DataFrame:
    """Return the published quotes after restating them with lake events for already stored dates.

    A late-arriving trade changes that day's last prices and the next day's price moves.
    """
    store = restore_store(spark, archive)
    publishing.publish_enriched_quotes(store)
    is_late = F.col("trade_dt") <= calendar_day(max(store.quotes.dates(), default=None))
    publishing.restate(read_events(spark, archive).where(is_late), store)
    return store.enriched.read()


def daily_market_run(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily pipeline on all landed files and return the enriched quotes.

    The pipeline runs ingestion, load and publishing in order, and is restartable.
    """
    landing = restore_landing(spark, archive)
    return run_daily(
        spark, landing.root, new_workspace(spark, "daily-run")
    ).enriched.read()


def sql_views_coverage_report(spark: SparkSession, archive: str) -> DataFrame:
    """Register the SQL views and use them to count quotes missing a last trade or a close.

    An increase in either count indicates missing trades.
    """
    views.register_views(open_trades(spark, archive), open_quotes(spark, archive))
    return views.build_coverage_report(spark)


def recover_quarantined_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Reparse rejected lines leniently and return each fragment with any recovered trade or quote.

    Only unrecoverable records then need to be redelivered.
    """
    return recover_lines(
        quarantine_bad_lines(spark, archive), new_workspace(spark, "recovery")
    )
