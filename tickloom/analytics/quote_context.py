"""Alternatives to the standard enrichment for matching quotes to trades in the same symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between, to_micros
from tickloom.functions.prices import is_finite
from tickloom.operators.asof import aggregate_as_of
from tickloom.operators.calendar import TradingCalendar, trade_dates
from tickloom.operators.ordered import WindowFrame, latest, window_sum
from tickloom.operators.slices import KeySample
from tickloom.plans.enrichment import with_moving_average
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import IDENTITY_COLUMNS, VENUE_DAY_KEY, VENUE_ORDER


def with_venue_last_trade(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Enrich each quote with its exchange's latest same-day priced trade and that trade's age."""
    matched = aggregate_as_of(
        quotes.select(*IDENTITY_COLUMNS, "bid_pr", "ask_pr"),
        trades.where(F.col("trade_pr").isNotNull()),
        VENUE_DAY_KEY,
        VENUE_ORDER,
        last_trade_tm=latest("event_tm"),
        last_trade_pr=latest("trade_pr"),
    )
    return matched.rows.withColumn(
        "trade_age_us", micros_between("last_trade_tm", "event_tm")
    )


def with_next_trade(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Enrich each quote with the first trade price and moving average at or after it, across days.

    This forward as-of join introduces look-ahead bias. Use it for research, not trading signals.
    """
    negated_time = -to_micros("event_tm")
    sample = KeySample.of([quotes, trades], IDENTITY_COLUMNS).saved()
    matched = aggregate_as_of(
        quotes.select(
            *IDENTITY_COLUMNS, "bid_pr", "ask_pr", negated_time.alias("backwards")
        ),
        with_moving_average(trades, sample=sample.only(1)).withColumn(
            "backwards", negated_time
        ),
        ["symbol"],
        ["backwards", "event_seq_nb", "exchange", "trade_dt"],
        sample=sample.map(lambda keys: keys.withColumn("backwards", negated_time)),
        next_trade_pr=latest("trade_pr"),
        next_mov_avg_pr=latest("mov_avg_pr"),
    )
    return matched.rows.drop("backwards")


def compare_to_prior_day_trades(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the prior day's trades on the same exchange below each quote's bid and above its ask.

    Each side is looked up in that day's cumulative trade counts by price, which avoids a
    many-to-many join between quotes and trades.
    """
    join_keys = ["prior_dt", "symbol", "exchange"]
    sort_cols = ["price", "event_seq_nb"]
    prior_days = TradingCalendar.of(trades).prior_days(trade_dates(quotes))
    price_levels = checkpoint(
        trades.where(is_finite("trade_pr"))
        .withColumnsRenamed({"trade_dt": "prior_dt", "trade_pr": "price"})
        .groupBy(*join_keys, "price")
        .agg(F.count("*").alias("n"), F.min("event_seq_nb").alias("event_seq_nb"))
    )
    with_prior_dt = quotes.select(*IDENTITY_COLUMNS, "bid_pr", "ask_pr").join(
        prior_days, "trade_dt", "left"
    )
    bids = with_prior_dt.withColumn("price", F.col("bid_pr"))
    bid_counts = aggregate_as_of(
        bids, price_levels, join_keys, sort_cols, strict=True, below_bid=window_sum("n")
    )
    asks = bid_counts.rows.withColumn("price", F.col("ask_pr"))
    bid_ask_counts = aggregate_as_of(
        asks,
        price_levels,
        join_keys,
        sort_cols,
        up_to_ask=window_sum("n"),
        n=window_sum("n", WindowFrame.ALL),
    )

    n_trades = F.zeroifnull("n")
    return bid_ask_counts.rows.select(
        *IDENTITY_COLUMNS,
        n_trades.alias("prior_trades"),
        F.when(is_finite("bid_pr"), F.zeroifnull("below_bid")).alias(
            "trades_below_bid"
        ),
        F.when(is_finite("ask_pr"), n_trades - F.zeroifnull("up_to_ask")).alias(
            "trades_above_ask"
        ),
    )
