"""Trading activity by exchange and time. All records are counted, regardless of price validity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import half_hour_slot
from tickloom.operators.calendar import TradingCalendar
from tickloom.schemas import FEED_DAY_KEY, SYMBOL_DAY_KEY, VENUE_DAY_KEY


def compute_market_shares(trades_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Compute each exchange's share of trades and quotes per symbol and day, per day, and overall."""
    records_df = trades_df.select(
        *VENUE_DAY_KEY, F.lit(True).alias("is_trade")
    ).unionByName(quotes_df.select(*VENUE_DAY_KEY, F.lit(False).alias("is_trade")))
    # Pre-aggregate so the three grouping sets expand the counts rather than the raw records.
    counts_df = records_df.groupBy(*VENUE_DAY_KEY).agg(
        F.count_if("is_trade").alias("n_trades"),
        F.count_if(~F.col("is_trade")).alias("n_quotes"),
    )
    level = (
        F.when(F.grouping("trade_dt") == 1, "total")
        .when(F.grouping("symbol") == 1, "day")
        .otherwise("symbol_day")
    )
    rollup_df = counts_df.groupingSets(
        [VENUE_DAY_KEY, FEED_DAY_KEY, ["exchange"]], *VENUE_DAY_KEY
    ).agg(
        level.alias("level"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("n_quotes").alias("n_quotes"),
    )
    market_window = Window.partitionBy("level", *SYMBOL_DAY_KEY)
    return rollup_df.select(
        "level",
        *VENUE_DAY_KEY,
        "n_trades",
        "n_quotes",
        F.try_divide("n_trades", F.sum("n_trades").over(market_window)).alias(
            "trade_share"
        ),
        F.try_divide("n_quotes", F.sum("n_quotes").over(market_window)).alias(
            "quote_share"
        ),
        F.try_divide("n_quotes", "n_trades").alias("quotes_per_trade"),
    )


def count_trades_per_slot(trades_df: DataFrame) -> DataFrame:
    """Return ``n_trades`` per day, symbol and half-hour ``slot``, omitting empty slots."""
    grouped_by_slot = trades_df.groupBy(
        *SYMBOL_DAY_KEY, half_hour_slot("event_tm").alias("slot")
    )
    return grouped_by_slot.agg(F.count("*").alias("n_trades"))


def find_activity_spikes(
    trades_df: DataFrame,
    spike_factor: int = 3,
    min_trades: int = 5,
    lookback_days: int = 5,
    min_days: int = 2,
) -> DataFrame:
    """Find half-hour slots with unusually high trade counts.

    A spike is at least ``spike_factor`` times the symbol's mean count for that slot on prior days.
    """
    slot_window = Window.partitionBy("symbol", "slot").orderBy("day_nb")
    lookback_window = slot_window.rangeBetween(-lookback_days, -1)
    n_trades = F.col("n_trades")
    n_prior_trades = F.col("n_earlier")
    n_days = F.least("day_nb", F.lit(lookback_days))
    return (
        count_trades_per_slot(trades_df)
        .join(TradingCalendar.of(trades_df).day_numbers(), "trade_dt")
        .withColumn(
            "n_earlier", F.coalesce(F.sum(n_trades).over(lookback_window), F.lit(0))
        )
        .where(
            (n_days >= min_days)
            & (n_trades >= min_trades)
            & (n_trades * n_days >= spike_factor * n_prior_trades)
        )
        .select(
            *SYMBOL_DAY_KEY,
            "slot",
            n_trades,
            (n_prior_trades / n_days).alias("usual_trades"),
        )
    )
