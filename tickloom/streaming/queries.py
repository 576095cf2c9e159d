"""Run the streaming jobs against a replay of a market archive.

The archive is replayed in batches. After each one, the job resumes from its checkpoint, processes
the available input and stops, as in a scheduled run. Each query returns the job's final output.
"""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import open_trades, read_events, read_quotes, read_trades
from tickloom.sources.replay import replay_landing, replay_rows
from tickloom.streaming import lake_jobs, market_jobs
from tickloom.streaming.enrichment import create_enrichment_job
from tickloom.streaming.heartbeats import Heartbeats
from tickloom.streaming.job import StreamJob


def stream_ingest_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Build the event lake by continuously ingesting each date's files as they land.

    Events are ingested exactly once and become readable within one trigger of landing.
    """
    landing, landing_days = replay_landing(spark, archive)
    return _run_job(
        lake_jobs.create_ingestion_job(landing, new_workspace(spark, "stream")),
        landing_days,
    )


def stream_apply_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert lake events batch by batch and return the union of the corrected trades and quotes.

    Readers see corrections without waiting for the end of the day.
    """
    return _run_job_on_lake(spark, archive, lake_jobs.corrections_job)


def stream_drop_resent_events(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the lake's trades and quotes by content.

    Consumers receive real corrections but no duplicates or unchanged resends.
    """
    return _run_job_on_lake(spark, archive, lake_jobs.distinct_contents_job)


def stream_corrected_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build five-minute bars, recomputing a bar whenever one of its trades is corrected.

    A cancelled bad tick leaves no spike in the chart.
    """
    return _run_job_on_lake(spark, archive, lake_jobs.corrected_bars_job)


def stream_top_of_book(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest quote per symbol and exchange.

    The result is a snapshot of the current market, small enough for any dashboard.
    """
    return _run_job_on_lake(spark, archive, lake_jobs.top_of_book_job)


def stream_feed_health(spark: SparkSession, archive: str) -> DataFrame:
    """Compute hourly record counts and delivery latency for each exchange's feed.

    A lagging feed shows up here long before the nightly audits.
    """
    return _run_job_on_lake(spark, archive, lake_jobs.feed_health_job)


def stream_sliding_average(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's 30-minute average price every five minutes as trades arrive.

    This is the streaming counterpart of the stored moving average.
    """
    trades, batches = replay_rows(read_trades(spark, archive), "arrival_tm")
    job = market_jobs.create_sliding_average_job(trades, new_workspace(spark, "stream"))
    return _run_job(job, batches)


def stream_price_move_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Find the first trade per symbol, day and direction over 5% from the prior day's last price.

    Alerting once per move prevents a volatile symbol from flooding the trading desk.
    """
    history = open_trades(spark, archive)
    trades, batches = replay_rows(history.read(), "arrival_tm")
    job = market_jobs.create_price_alerts_job(
        trades, history, new_workspace(spark, "stream")
    )
    return _run_job(job, batches)


def stream_quote_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Detect bursts of ten or more quotes, at most a second apart, per symbol and exchange.

    Bursts can indicate quote stuffing, an attempt to slow down other traders.
    """
    quotes, batches = replay_rows(read_quotes(spark, archive), "event_tm")
    heartbeats = Heartbeats(spark, new_workspace(spark, "heartbeats"))
    job = market_jobs.create_quote_bursts_job(
        quotes, heartbeats, new_workspace(spark, "stream")
    )
    return _run_job(job, batches, heartbeats)


def stream_quote_enrichment(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each quote with the last price and moving average from a separate trade stream.

    This produces the same values intraday as the nightly batch job.
    """
    trades, trade_batches = replay_rows(read_trades(spark, archive), "event_tm")
    quotes, quote_batches = replay_rows(read_quotes(spark, archive), "event_tm")
    heartbeats = Heartbeats(spark, new_workspace(spark, "heartbeats"))
    job = create_enrichment_job(
        trades, quotes, heartbeats, new_workspace(spark, "stream")
    )
    return _run_job(job, zip(trade_batches, quote_batches, strict=True), heartbeats)


def _run_job_on_lake(
    spark: SparkSession, archive: str, define_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    events, batches = replay_rows(read_events(spark, archive), "arrival_tm")
    return _run_job(define_job(events, new_workspace(spark, "stream")), batches)


def _run_job(
    job: StreamJob, batches: Iterable[object], heartbeats: Heartbeats | None = None
) -> DataFrame:
    for _ in batches:
        job.catch_up()
    if heartbeats:
        heartbeats.announce(datetime.max)
        job.catch_up()
    return job.read()
