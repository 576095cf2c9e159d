"""Transformations that build enriched quotes from corrected trades and quotes.

Averages and last prices are consolidated across all exchanges, while the close comes from the
quote's own exchange. Null prices are ignored; zero, negative and NaN prices are used as is.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HALF_HOUR, interval_start
from tickloom.operators.asof import aggregate_as_of, aggregate_over_span
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.joins import broadcast_if_small, join_lookup
from tickloom.operators.ordered import count, latest, window_sum
from tickloom.operators.slices import KeySample
from tickloom.schemas import (
    ENRICHED_QUOTE_SCHEMA,
    IDENTITY_COLUMNS,
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    SYMBOL_DAY_KEY,
    TAPE_ORDER,
    TRADE,
    VENUE_DAY_KEY,
)

MOVING_AVERAGE_SPAN = HALF_HOUR


def with_moving_average(
    trades: DataFrame,
    span: timedelta = MOVING_AVERAGE_SPAN,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add ``mov_avg_pr``, the mean price per symbol and day over a trailing ``span`` window."""
    priced_trades = trades.where(F.col("trade_pr").isNotNull())
    window_totals = aggregate_over_span(
        trades,
        priced_trades,
        SYMBOL_DAY_KEY,
        start=-span,
        sample=sample,
        amount=window_sum("trade_pr"),
        n=count(),
    )
    return window_totals.select(
        *trades.columns, (F.col("amount") / F.col("n")).alias("mov_avg_pr")
    )


def with_last_trade(
    quotes: DataFrame, trades_with_avg: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add the day's last non-null trade price and moving average at or before each quote."""
    return aggregate_as_of(
        quotes,
        trades_with_avg,
        SYMBOL_DAY_KEY,
        TAPE_ORDER,
        sample=sample,
        last_trade_pr=latest("trade_pr"),
        last_mov_avg_pr=latest("mov_avg_pr"),
    ).rows


def with_trade_context(
    quotes: DataFrame, trades: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return trades with moving averages and quotes with last trades, sharing one key sample."""
    sample = KeySample.of([quotes, trades], IDENTITY_COLUMNS).saved()
    trades_with_avg = with_moving_average(trades, sample=sample.only(1))
    return trades_with_avg, with_last_trade(quotes, trades_with_avg, sample)


def compute_prior_closes(
    trades: DataFrame, prior_days: DataFrame, span: timedelta = MOVING_AVERAGE_SPAN
) -> DataFrame:
    """Return the last ``prior_dt`` trade per symbol and exchange for each ``trade_dt``.

    The close is that trade's moving average, which limits the effect of an outlier last price. Only
    one average per exchange is needed, so two aggregations suffice and the trades are never sorted.
    """
    close_tm = F.col("close_tm")
    event_tm = F.col("event_tm")
    # The closing window overlaps two time buckets of size span; trades in others cannot match.
    buckets = F.array(
        interval_start(close_tm - F.lit(span), span), interval_start(close_tm, span)
    )
    closing_times = (
        trades.groupBy(*VENUE_DAY_KEY)
        .agg(F.max(event_tm).alias("close_tm"))
        .withColumn("interval", F.explode(buckets))
    )
    is_at_close = (F.col("traded_on") == F.col("exchange")) & (event_tm == close_tm)
    last_price = F.max_by("trade_pr", F.when(is_at_close, F.col("event_seq_nb")))
    return (
        trades.withColumnRenamed("exchange", "traded_on")
        .withColumn("interval", interval_start(event_tm, span))
        .join(broadcast_if_small(closing_times), [*SYMBOL_DAY_KEY, "interval"])
        .where(event_tm.between(close_tm - F.lit(span), close_tm))
        .groupBy(F.col("trade_dt").alias("prior_dt"), "symbol", "exchange", close_tm)
        .agg(last_price.alias("last_trade_pr"), F.avg("trade_pr").alias("close_pr"))
        .join(prior_days, "prior_dt")
        .select(*VENUE_DAY_KEY, "prior_dt", close_tm, "last_trade_pr", "close_pr")
    )


def with_price_moves(
    quotes: DataFrame, closes: DataFrame, task_order: Sequence[str] = ()
) -> DataFrame:
    """Add ``close_pr`` and the bid and ask moves relative to it, or nulls if there is no close.

    If the quotes are sorted within partitions by ``task_order``, that order is preserved.
    """
    lookup = closes.select(*VENUE_DAY_KEY, "close_pr")
    moves = {
        f"{side}_mv": F.col(side) - F.col("close_pr") for side in ("bid_pr", "ask_pr")
    }
    return join_lookup(quotes, lookup, VENUE_DAY_KEY, task_order).withColumns(moves)


def enrich_quotes(quotes: DataFrame, trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Return one enriched row per quote, using same-day trades and :func:`compute_prior_closes`.

    The last-trade as-of join leaves rows sorted within partitions by date, symbol and time.
    """
    _, quotes_with_trade = with_trade_context(quotes, trades)
    enriched = with_price_moves(
        quotes_with_trade, closes, task_order=[*SYMBOL_DAY_KEY, "event_tm"]
    )
    return enriched.select(*ENRICHED_QUOTE_SCHEMA.names)


def enrich_history(
    quotes: DataFrame, trades: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Enrich the quotes for ``dates``, deriving prior trading days and closes from ``trades``."""
    prior_days = TradingCalendar.of(trades).prior_days(dates)
    return enrich_quotes(quotes, trades, compute_prior_closes(trades, prior_days))


def build_consolidated_tape(quotes: DataFrame, trades_with_avg: DataFrame) -> DataFrame:
    """Union quotes and trades into a common schema.

    The corrected tables are unique on their identity columns, so no deduplication is needed.
    """
    tape = quotes.withColumn("rec_type", F.lit(QUOTE)).unionByName(
        trades_with_avg.withColumn("rec_type", F.lit(TRADE)), allowMissingColumns=True
    )
    return tape.select(
        "trade_dt",
        "rec_type",
        "symbol",
        *TAPE_ORDER,
        *QUOTE_VALUE_COLUMNS,
        "trade_pr",
        "mov_avg_pr",
    )
