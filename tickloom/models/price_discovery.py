"""Measure which exchanges lead price discovery for a symbol and which lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.ticks import with_tick_returns
from tickloom.functions.clock import HALF_HOUR, interval_start
from tickloom.functions.prices import is_two_sided, mid_price, thresholded_sign
from tickloom.schemas import SYMBOL_DAY_KEY


def compute_discovery_shares(
    quotes: DataFrame, period: timedelta = HALF_HOUR, max_spike: float = 0.25
) -> DataFrame:
    """Compute the weighted price contribution (Barclay and Warner, 1993) per symbol and exchange.

    Each quote is credited with the log return from the symbol's previous mid, on any exchange, to
    its own. A lagging exchange repeats a known price, or reverts to a stale one, so it contributes
    zero or less. A log return larger than ``max_spike`` that is immediately reversed also
    contributes nothing, and is counted in ``n_bad_ticks``.

    ``contribution`` is the exchange's share of the net moves per ``period``. ``discovery_share``
    is the same with negative values clipped to zero, sums to 1 per symbol, and equals
    ``quote_share`` if the price never moved. ``lead_ratio`` is above 1 where an exchange's
    discovery share exceeds its quote share.
    """
    moves = (
        with_tick_returns(quotes.where(is_two_sided()), mid_price(), max_spike)
        .rows.withColumn("period_start", interval_start("event_tm", period))
        .groupBy(*SYMBOL_DAY_KEY, "period_start", "exchange")
        .agg(
            F.count("*").alias("n_quotes"),
            F.count_if("is_bad_tick").alias("n_bad_ticks"),
            F.zeroifnull(F.sum("step")).alias("move"),
        )
    )
    net_move = F.sum("move").over(Window.partitionBy(*SYMBOL_DAY_KEY, "period_start"))
    contributions = (
        moves.withColumn(
            "credit", F.col("move") * F.zeroifnull(thresholded_sign(net_move))
        )
        .groupBy("symbol", "exchange")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_quotes", "n_bad_ticks", "credit"))
        )
    )

    symbol_window = Window.partitionBy("symbol")
    positive_credit = F.greatest("credit", F.lit(0.0))
    quote_share = F.col("n_quotes") / F.sum("n_quotes").over(symbol_window)
    positive_share = F.try_divide(
        positive_credit, F.sum(positive_credit).over(symbol_window)
    )
    rank_window = symbol_window.orderBy(F.desc("discovery_share"), "exchange")
    shares = contributions.select(
        "symbol",
        "exchange",
        "n_quotes",
        "n_bad_ticks",
        quote_share.alias("quote_share"),
        F.zeroifnull(F.try_divide("credit", F.sum("credit").over(symbol_window))).alias(
            "contribution"
        ),
        F.coalesce(positive_share, quote_share).alias("discovery_share"),
    )
    return shares.withColumns(
        {
            "lead_ratio": F.col("discovery_share") / F.col("quote_share"),
            "leader_rank": F.row_number().over(rank_window),
        }
    )
