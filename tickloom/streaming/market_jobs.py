"""Live market reports from streams of corrected trades or quotes."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickloom.analytics.daily import get_prior_last_prices
from tickloom.functions.clock import (
    FIVE_MINUTES,
    HALF_HOUR,
    SECOND,
    duration_to_micros,
    to_utc_instant,
)
from tickloom.functions.prices import (
    TOLERANCE,
    thresholded_direction,
    is_valid_price,
    relative_change,
)
from tickloom.operators.calendar import TradingCalendar, trade_dates
from tickloom.operators.joins import broadcast_if_small
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.scratch import staged
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER, VENUE_DAY_KEY, build_schema
from tickloom.sources.archive import History
from tickloom.sources.store import DatePartitionedTable
from tickloom.streaming.heartbeats import Heartbeats
from tickloom.streaming.job import StreamJob
from tickloom.streaming.sinks import create_upsert_job

# Merges sessions within each partition before the shuffle, reducing skew from busy symbols.
_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

_ALERT_SCHEMA = StructType(
    [
        *build_schema(*SYMBOL_DAY_KEY),
        StructField("direction", StringType()),
        *build_schema(*TAPE_ORDER, "trade_pr"),
        StructField("prior_last_pr", DoubleType()),
    ]
)


def _format_duration(duration: timedelta) -> str:
    return f"{duration_to_micros(duration)} microseconds"


def create_sliding_average_job(
    trades: DataFrame,
    folder: str,
    length: timedelta = HALF_HOUR,
    slide: timedelta = FIVE_MINUTES,
) -> StreamJob:
    """Maintain each symbol's average valid price over sliding windows, including late trades."""
    averages = (
        trades.where(is_valid_price())
        .groupBy(
            *SYMBOL_DAY_KEY,
            F.window("event_tm", _format_duration(length), _format_duration(slide)),
        )
        .agg(F.count("*").alias("n_trades"), F.avg("trade_pr").alias("avg_pr"))
        .select(
            *SYMBOL_DAY_KEY,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_trades",
            "avg_pr",
        )
    )
    return create_upsert_job(averages, [*SYMBOL_DAY_KEY, "window_start"], folder)


def create_price_alerts_job(
    trades: DataFrame, history: History, folder: str, threshold: float = 0.05
) -> StreamJob:
    """Record the first trade per symbol, day and direction whose price move exceeds ``threshold``.

    Moves are relative to the prior day's last price, which each batch looks up in ``history``, the
    stored trades. If the stream has advanced past a day that is not stored yet, the job fails
    rather than compare against a stale price; restart it after the end-of-day load.
    """
    spark = trades.sparkSession
    key = [*SYMBOL_DAY_KEY, "direction"]
    seen_dates_dir = f"{folder}/seen"
    table = DatePartitionedTable(spark, f"{folder}/table", _ALERT_SCHEMA)
    fs = HadoopFileSystem(spark, folder)
    direction = thresholded_direction(
        relative_change("trade_pr", "prior_last_pr"), threshold + TOLERANCE
    )

    def get_first_breaches(breaches: DataFrame) -> DataFrame:
        first_breach = F.min(F.struct(*TAPE_ORDER, "trade_pr", "prior_last_pr")).alias(
            "first"
        )
        return breaches.groupBy(*key).agg(first_breach).select(*key, "first.*")

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        days = trade_dates(batch)
        calendar = TradingCalendar(spark, history.dates())
        seen_dates = set(map(date.fromisoformat, fs.names(seen_dates_dir)))
        for prev_day, day in pairwise(sorted(seen_dates.union(days))):
            if prev_day > (calendar.prior_day(day) or date.min):
                raise RuntimeError(
                    f"the trades of {prev_day} must be stored before {day} is judged"
                )
        for day in set(days) - seen_dates:
            fs.write_text(f"{seen_dates_dir}/{day}", "")

        prior_trades = history.read(set(filter(None, map(calendar.prior_day, days))))
        prior_prices = broadcast_if_small(
            get_prior_last_prices(prior_trades, calendar.prior_days(days))
        )
        joined = batch.where(is_valid_price()).join(prior_prices, list(SYMBOL_DAY_KEY))
        breaches = joined.withColumn("direction", direction).dropna(subset="direction")
        with staged(get_first_breaches(breaches)) as new_alerts:
            table.upsert(
                new_alerts,
                key,
                lambda existing: get_first_breaches(new_alerts.unionByName(existing)),
            )

    writer = trades.writeStream.foreachBatch(upsert_alerts)
    return StreamJob(spark, folder, writer, lambda: table.read().drop("event_seq_nb"))


def create_quote_bursts_job(
    quotes: DataFrame,
    heartbeats: Heartbeats,
    folder: str,
    max_gap: timedelta = SECOND,
    min_quotes: int = 10,
    watermark_delay: timedelta = SECOND,
) -> StreamJob:
    """Append each closed session of quotes, at most ``max_gap`` apart, per symbol and exchange.

    No quote may be more than ``watermark_delay`` older than a quote in an earlier batch. A session
    closes once a later quote for any symbol, or a heartbeat, advances the watermark past its end.
    """
    spark = quotes.sparkSession
    path = f"{folder}/table"
    bursts = (
        quotes.select(*VENUE_DAY_KEY, "event_tm")
        .unionByName(heartbeats.stream(), allowMissingColumns=True)
        .withColumn("instant", to_utc_instant("event_tm"))
        .withWatermark("instant", _format_duration(watermark_delay))
        .groupBy(*VENUE_DAY_KEY, F.session_window("instant", _format_duration(max_gap)))
        .agg(
            F.min("event_tm").alias("start_tm"),
            F.max("event_tm").alias("end_tm"),
            F.count("symbol").alias("n_quotes"),
        )
        .where(F.col("n_quotes") >= min_quotes)
        .drop("session_window")
    )
    return StreamJob(
        spark,
        folder,
        bursts.writeStream.format("parquet").option("path", path),
        lambda: spark.read.schema(bursts.schema).parquet(path),
        settings={_MERGE_LOCAL_SESSIONS_CONF: "true"},
    )
