"""Daily metrics per symbol. Only valid prices are used, but any trade defines a trading day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import from_micros, micros_between, to_micros
from tickloom.functions.prices import is_valid_price, relative_change
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.ordered import next_value, window_max, scan
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER, VENUE_DAY_KEY


def first_price() -> Column:
    return F.min_by("trade_pr", F.struct(*TAPE_ORDER))


def last_price() -> Column:
    return F.max_by("trade_pr", F.struct(*TAPE_ORDER))


def get_last_prices(trades: DataFrame) -> DataFrame:
    """Return the last valid trade price per symbol and day as ``last_pr``."""
    return (
        trades.where(is_valid_price())
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(last_price().alias("last_pr"))
    )


def get_prior_last_prices(trades: DataFrame, prior_days: DataFrame) -> DataFrame:
    """Return each symbol's last price on ``prior_dt`` as ``prior_last_pr``, keyed by trade date."""
    return (
        get_last_prices(trades)
        .withColumnsRenamed({"trade_dt": "prior_dt", "last_pr": "prior_last_pr"})
        .join(prior_days, "prior_dt")
        .select(*SYMBOL_DAY_KEY, "prior_last_pr")
    )


def _with_prior_last_price(
    daily_prices: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Add ``prior_last_pr`` to symbol-day aggregates without rereading the trades."""
    prior_day_window = (
        Window.partitionBy("symbol").orderBy("day_nb").rangeBetween(-1, -1)
    )
    numbered = daily_prices.join(calendar.day_numbers(), "trade_dt")
    return numbered.withColumn(
        "prior_last_pr", F.max("last_pr").over(prior_day_window)
    ).drop("day_nb")


def summarize_days(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily open, high, low, last price, TWAP, overnight gap and return."""
    valid_trades = trades.where(is_valid_price())
    duration_us = micros_between("event_tm", "next_tm")
    daily_prices = (
        scan(valid_trades, SYMBOL_DAY_KEY, TAPE_ORDER, next_tm=next_value("event_tm"))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            first_price().alias("open_pr"),
            F.max("trade_pr").alias("high_pr"),
            F.min("trade_pr").alias("low_pr"),
            last_price().alias("last_pr"),
            F.count("*").alias("n_trades"),
            F.try_divide(
                F.sum(F.col("trade_pr") * duration_us), F.sum(duration_us)
            ).alias("twap_pr"),
        )
    )
    return _with_prior_last_price(daily_prices, TradingCalendar.of(trades)).withColumns(
        {
            "overnight_gap": relative_change("open_pr", "prior_last_pr"),
            "day_return": relative_change("last_pr", "prior_last_pr"),
        }
    )


def rank_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and top losers by return from the prior day's last price."""
    day_return = F.col("day_return")
    rank_window = Window.partitionBy("trade_dt", "side").orderBy(
        F.abs(day_return).desc(), "symbol"
    )
    return (
        _with_prior_last_price(get_last_prices(trades), TradingCalendar.of(trades))
        .withColumn("day_return", relative_change("last_pr", "prior_last_pr"))
        .where(day_return != 0)
        .withColumn("side", F.when(day_return > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .where(F.col("mover_rank") <= top_n)
        .select(
            "trade_dt",
            "side",
            "mover_rank",
            "symbol",
            "last_pr",
            "prior_last_pr",
            day_return,
        )
    )


def forward_fill_closes(trades: DataFrame) -> DataFrame:
    """Return the latest prior close and its age for each symbol, exchange and trading day."""
    calendar = TradingCalendar.of(trades)
    closes = (
        trades.where(is_valid_price())
        .groupBy(*VENUE_DAY_KEY)
        .agg(last_price().alias("close_pr"))
        .join(calendar.day_numbers(), "trade_dt")
        .withColumnsRenamed({"trade_dt": "close_dt", "day_nb": "close_nb"})
    )
    venue_window = Window.partitionBy("symbol", "exchange").orderBy("close_nb")
    next_close_nb = F.lead("close_nb", default=len(calendar.days) - 1).over(
        venue_window
    )
    fill_start = F.col("close_nb") + 1
    fill_end = F.col("last_use_nb")
    return (
        closes.withColumn("last_use_nb", next_close_nb)
        .where(fill_start <= fill_end)
        .withColumn("day_nb", F.explode(F.sequence(fill_start, fill_end)))
        .join(calendar.day_numbers(), "day_nb")
        .withColumn("silent_days", F.col("day_nb") - fill_start)
        .select(*VENUE_DAY_KEY, "close_dt", "close_pr", "silent_days")
    )


def compute_max_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute the maximum intraday drawdown per symbol and day, keeping the earliest on ties."""
    peak_candidate = F.struct("trade_pr", (-to_micros("event_tm")).alias("earliness"))
    valid_trades = trades.where(is_valid_price())
    drawdown = 1 - F.col("trade_pr") / F.col("peak.trade_pr")
    drawdown_details = F.struct(
        drawdown.alias("drawdown"), "peak", "event_tm", "trade_pr"
    )
    return (
        scan(valid_trades, SYMBOL_DAY_KEY, TAPE_ORDER, peak=window_max(peak_candidate))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.min_by(drawdown_details, F.struct(-drawdown, *TAPE_ORDER)).alias("fall"))
        .select(
            *SYMBOL_DAY_KEY,
            F.col("fall.drawdown").alias("max_drawdown"),
            from_micros(-F.col("fall.peak.earliness")).alias("peak_tm"),
            F.col("fall.peak.trade_pr").alias("peak_pr"),
            F.col("fall.event_tm").alias("trough_tm"),
            F.col("fall.trade_pr").alias("trough_pr"),
        )
    )
