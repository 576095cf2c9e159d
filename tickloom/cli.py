"""Command-line interface. Run with ``python -m tickloom <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.audits.corrections import get_records_as_of, look_up_versions
from tickloom.audits.validation import validate_events
from tickloom.catalog import QUERIES
from tickloom.plans import ingestion, publishing
from tickloom.plans.compaction import compact_lake
from tickloom.plans.daily_run import run_daily, open_run_journal
from tickloom.plans.end_of_day import EndOfDayBackfill, load_end_of_day
from tickloom.plans.views import register_views
from tickloom.runtime.files import create_file_stream_reader
from tickloom.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
from tickloom.settings import start_session
from tickloom.sources.archive import open_lake, open_quotes, open_trades, read_events
from tickloom.sources.landing import Landing
from tickloom.sources.store import MarketStore, get_table_path
from tickloom.streaming import lake_jobs, market_jobs
from tickloom.streaming.enrichment import create_enrichment_job
from tickloom.streaming.heartbeats import Heartbeats
from tickloom.streaming.job import StreamJob

Dates = Sequence[date] | None

LAKE_STREAMS = {
    "corrections": lake_jobs.corrections_job,
    "distinct-contents": lake_jobs.distinct_contents_job,
    "bars": lake_jobs.corrected_bars_job,
    "top-of-book": lake_jobs.top_of_book_job,
    "feed-health": lake_jobs.feed_health_job,
}


def daily_run(
    spark: SparkSession, landing: str, archive: str, landing_dates: Dates = None
) -> None:
    """Run the ingest, load and publish stages. Rerun to resume after an interruption."""
    run_daily(spark, landing, archive, landing_dates)


def status(spark: SparkSession, archive: str) -> None:
    """Print the last load's statistics and the latest status of each daily run stage."""
    for load in open_lake(spark, archive).loads()[-1:]:
        print(
            f"last load: {load.n_files} files, {load.n_lines} lines, {load.n_bad_lines} bad"
        )
    for entry in open_run_journal(spark, archive).latest().values():
        print(
            entry.recorded_at, entry.step, entry.status, entry.details.get("error", "")
        )


def ingest(
    spark: SparkSession, landing: str, archive: str, landing_dates: Dates = None
) -> None:
    """Ingest new files from the landing zone into the event lake."""
    ingestion.ingest_new_files(
        Landing(spark, landing), open_lake(spark, archive), landing_dates
    )


def quarantine(
    spark: SparkSession, landing: str, archive: str, landing_dates: Dates = None
) -> None:
    """Quarantine the lines rejected by ingestion, with their source and rejection reason."""
    lines_df = Landing(spark, landing).read(landing_dates)
    ingestion.quarantine_lines(lines_df, get_table_path(archive, "rejected_lines"))


def end_of_day(spark: SparkSession, archive: str, trade_dates: Dates = None) -> None:
    """Merge the event lake into the corrected trades and quotes."""
    load_end_of_day(open_lake(spark, archive), MarketStore(spark, archive), trade_dates)


def rebuild_day(spark: SparkSession, archive: str, trade_date: date) -> None:
    """Overwrite one date's trades and quotes with data from the event lake."""
    lake = open_lake(spark, archive)
    store = MarketStore(spark, archive)
    load_end_of_day(lake, store, [trade_date], replace=True)


def backfill(spark: SparkSession, archive: str, max_dates: int | None = None) -> None:
    """Run the end-of-day load one date at a time, skipping completed dates."""
    EndOfDayBackfill(open_lake(spark, archive), MarketStore(spark, archive)).run(
        max_dates
    )


def publish(spark: SparkSession, archive: str, trade_dates: Dates = None) -> None:
    """Recompute and overwrite the enriched quotes."""
    publishing.publish_enriched_quotes(MarketStore(spark, archive), trade_dates)


def restate(spark: SparkSession, archive: str, trade_dates: Dates = None) -> None:
    """Merge lake events into the stored tables and republish the affected dates."""
    publishing.restate(
        open_lake(spark, archive).read(trade_dates), MarketStore(spark, archive)
    )


def compact(spark: SparkSession, archive: str, trade_dates: Dates = None) -> None:
    """Compact the event lake into a few sorted files and print the old files' backup path."""
    print(compact_lake(open_lake(spark, archive), trade_dates))


def follow_landing(
    spark: SparkSession, landing: str, archive: str, every: str | None = None
) -> None:
    """Run streaming ingestion. This job must be the only writer to the archive's event lake."""
    _run_stream(lake_jobs.create_ingestion_job(Landing(spark, landing), archive), every)


def follow_lake(
    spark: SparkSession,
    archive: str,
    stream: str,
    output: str,
    every: str | None = None,
) -> None:
    """Incrementally update a table from new events in the lake."""
    _run_stream(LAKE_STREAMS[stream](open_lake(spark, archive).stream(), output), every)


def follow_averages(
    spark: SparkSession, trades: str, output: str, every: str | None = None
) -> None:
    """Compute each symbol's sliding 30-minute average price from a stream of trades."""
    _run_stream(
        market_jobs.create_sliding_average_job(
            _read_stream(spark, trades, TRADE_SCHEMA), output
        ),
        every,
    )


def follow_alerts(
    spark: SparkSession,
    archive: str,
    trades: str,
    output: str,
    every: str | None = None,
) -> None:
    """Alert when a stream of trades moves over 5% from the archive's prior last price."""
    live_df = _read_stream(spark, trades, TRADE_SCHEMA)
    history_df = open_trades(spark, archive)
    _run_stream(market_jobs.create_price_alerts_job(live_df, history_df, output), every)


def follow_bursts(
    spark: SparkSession,
    quotes: str,
    heartbeats: str,
    output: str,
    every: str | None = None,
) -> None:
    """Record each burst of rapid quoting in a stream of quotes."""
    live_df = _read_stream(spark, quotes, QUOTE_SCHEMA)
    _run_stream(
        market_jobs.create_quote_bursts_job(
            live_df, Heartbeats(spark, heartbeats), output
        ),
        every,
    )


def follow_quotes(
    spark: SparkSession,
    trades: str,
    quotes: str,
    heartbeats: str,
    output: str,
    every: str | None = None,
) -> None:
    """Enrich a quote stream with the last price and moving average from a trade stream."""
    streams = _read_stream(spark, trades, TRADE_SCHEMA), _read_stream(
        spark, quotes, QUOTE_SCHEMA
    )
    _run_stream(
        create_enrichment_job(*streams, Heartbeats(spark, heartbeats), output), every
    )


def heartbeat(spark: SparkSession, heartbeats: str, cutoff: datetime) -> None:
    """Signal that all data before the cutoff has arrived, so streams flush buffered results."""
    Heartbeats(spark, heartbeats).announce(cutoff)


def validate(
    spark: SparkSession, archive: str, output: str, trade_dates: Dates = None
) -> None:
    """Validate the lake's trades and quotes, writing valid and invalid rows to separate folders."""
    validate_events(open_lake(spark, archive).read(trade_dates), output)


def versions(
    spark: SparkSession,
    archive: str,
    trade_date: date,
    symbol: str,
    numbers: Sequence[int],
    output: str | None = None,
) -> None:
    """List all delivered versions of the records with the given sequence numbers."""
    _write_or_show(
        look_up_versions(read_events(spark, archive), trade_date, symbol, numbers),
        output,
    )


def as_known_at(
    spark: SparkSession, archive: str, cutoff: datetime, output: str | None = None
) -> None:
    """Build a point-in-time snapshot of the trades and quotes known as of the cutoff."""
    _write_or_show(get_records_as_of(read_events(spark, archive), cutoff), output)


def sql(
    spark: SparkSession,
    archive: str,
    statement: str,
    trade_dates: Dates = None,
    output: str | None = None,
) -> None:
    """Run SQL on the views trades, quotes, trade_mov_avg, prior_close and quote_movement."""
    register_views(
        open_trades(spark, archive), open_quotes(spark, archive), trade_dates
    )
    _write_or_show(spark.sql(statement), output)


def query(
    spark: SparkSession, archive: str, name: str, output: str | None = None
) -> None:
    """Run a named query."""
    _write_or_show(QUERIES[name](spark, archive), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return create_file_stream_reader(spark).schema(schema).parquet(path)


def _run_stream(job: StreamJob, every: str | None) -> None:
    if every:
        job.follow(every)
    else:
        job.catch_up()


_COMMANDS = (
    daily_run,
    status,
    ingest,
    quarantine,
    end_of_day,
    rebuild_day,
    backfill,
    publish,
    restate,
    compact,
    follow_landing,
    follow_lake,
    follow_averages,
    follow_alerts,
    follow_bursts,
    follow_quotes,
    heartbeat,
    validate,
    versions,
    as_known_at,
    sql,
    query,
)

_DATES = {
    "nargs": "+",
    "type": date.fromisoformat,
    "metavar": "DATE",
    "help": "default: all",
}
_OPTIONS = {
    "landing": {"help": "the folder where the exchanges drop their files"},
    "archive": {"help": "the folder of the event lake and the tables"},
    "output": {
        "help": "the folder for the result; where optional, the default prints a few rows"
    },
    "trades": {"help": "a folder to which Parquet files of trades are added"},
    "quotes": {"help": "a folder to which Parquet files of quotes are added"},
    "heartbeats": {"help": "the folder of the heartbeats"},
    "landing_dates": _DATES,
    "trade_dates": _DATES,
    "trade_date": {"type": date.fromisoformat, "metavar": "DATE"},
    "symbol": {"help": "the symbol, exactly as it was delivered"},
    "numbers": {"nargs": "+", "type": int, "metavar": "NUMBER"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "an exchange time: YYYY-MM-DDTHH:MM:SS",
    },
    "statement": {"help": "a Spark SQL query"},
    "max_dates": {"type": int, "help": "stop after this many dates"},
    "stream": {"choices": LAKE_STREAMS},
    "every": {
        "help": "keep running at this interval, such as '10 seconds'; default: catch up"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of " + ", ".join(QUERIES),
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and options from its parameters."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Jobs for trade and quote data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    command(start_session(f"tickloom {command.__name__}"), **options)
