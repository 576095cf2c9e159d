"""Market snapshots at regular intervals from the open through the close of each session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.daily import get_prior_last_prices
from tickloom.functions.clock import (
    FIVE_MINUTES,
    HALF_HOUR,
    MICROSECOND,
    SESSION_CLOSE,
    SESSION_OPEN,
    is_in_dates,
    timestamp_at_offset,
    count_whole_steps,
)
from tickloom.functions.prices import is_two_sided, is_valid_price
from tickloom.operators.calendar import TradingCalendar
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER


def _valid_trade() -> Column:
    return F.when(is_valid_price(), F.struct(*TAPE_ORDER, "trade_pr"))


def _valid_quote() -> Column:
    return F.when(is_two_sided(), F.struct(*TAPE_ORDER, "bid_pr", "ask_pr"))


def _running_max_at_snapshots(
    records: DataFrame, start_offset: timedelta, interval: timedelta, **values: Column
) -> DataFrame:
    """Compute each value's running maximum as of every snapshot (``mark_tm``), per symbol and day.

    Records are pre-aggregated to one row per snapshot before the shuffle, so window partition size
    is bounded by the number of snapshots per day.
    """
    n_snapshots = (SESSION_CLOSE - start_offset) // interval + 1
    elapsed = F.col("event_tm") - timestamp_at_offset("trade_dt", start_offset)
    bucket = F.greatest(
        count_whole_steps(elapsed + F.lit(interval - MICROSECOND), interval), F.lit(0)
    )
    # Records after the last snapshot go in an overflow bucket, so their symbol still gets rows.
    updates = records.groupBy(
        *SYMBOL_DAY_KEY, F.least(bucket, F.lit(n_snapshots)).alias("seen_at")
    ).agg(*(F.max(value).alias(name) for name, value in values.items()))
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("seen_at")
    fill_ranges = updates.withColumns(
        {
            "from_mark": F.when(F.row_number().over(day_window) == 1, 0).otherwise(
                F.col("seen_at")
            ),
            "to_mark": F.lead("seen_at", 1, n_snapshots).over(day_window) - 1,
            **{name: F.max(name).over(day_window) for name in values},
        }
    ).where(F.col("from_mark") < n_snapshots)
    snapshot_nb = F.col("mark")
    return fill_ranges.withColumn(
        "mark", F.explode(F.sequence("from_mark", "to_mark"))
    ).select(
        *SYMBOL_DAY_KEY,
        (
            timestamp_at_offset("trade_dt", start_offset)
            + snapshot_nb * F.lit(interval)
        ).alias("mark_tm"),
        *(
            F.when(snapshot_nb >= F.col("seen_at"), F.col(name)).alias(name)
            for name in values
        ),
    )


def take_snapshots(
    trades: DataFrame, quotes: DataFrame, interval: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return each symbol's latest same-day valid trade and two-sided quote at every snapshot."""
    records = trades.unionByName(quotes, allowMissingColumns=True)
    snapshots = _running_max_at_snapshots(
        records, SESSION_OPEN, interval, trade=_valid_trade(), quote=_valid_quote()
    )
    return snapshots.select(
        *SYMBOL_DAY_KEY,
        F.col("mark_tm").alias("snapshot_tm"),
        F.col("trade.event_tm").alias("trade_tm"),
        "trade.trade_pr",
        F.col("quote.event_tm").alias("quote_tm"),
        "quote.bid_pr",
        "quote.ask_pr",
    )


def compute_market_breadth(
    trades: DataFrame, interval: timedelta = HALF_HOUR
) -> DataFrame:
    """Count symbols priced above, below and at their prior day's last price at every snapshot."""
    calendar = TradingCalendar.of(trades)
    price = F.col("trade.trade_pr")
    prior_price = F.col("prior_last_pr")
    after_first_day = trades.where(is_in_dates("trade_dt", calendar.days[1:]))
    return (
        _running_max_at_snapshots(
            after_first_day, SESSION_OPEN + interval, interval, trade=_valid_trade()
        )
        .join(
            get_prior_last_prices(trades, calendar.prior_days()),
            list(SYMBOL_DAY_KEY),
            "left",
        )
        .groupBy("trade_dt", "mark_tm")
        .agg(
            F.count_if(price > prior_price).alias("advancing"),
            F.count_if(price < prior_price).alias("declining"),
            F.count_if(price == prior_price).alias("unchanged"),
        )
    )
