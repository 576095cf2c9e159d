"""Trade classification and transaction cost analysis based on surrounding quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.ticks import with_tick_returns
from tickloom.functions.clock import FIVE_MINUTES, MICROSECOND, SECOND
from tickloom.functions.prices import (
    BASIS_POINTS,
    TOLERANCE,
    is_two_sided,
    is_valid_price,
    mid_price,
    thresholded_sign,
)
from tickloom.operators.asof import aggregate_as_of, aggregate_before_and_after
from tickloom.operators.ordered import (
    count,
    window_max,
    latest,
    window_min,
    previous_non_null,
)
from tickloom.schemas import (
    IDENTITY_COLUMNS,
    SYMBOL_DAY_KEY,
    VENUE_DAY_KEY,
    VENUE_ORDER,
)


def classify_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Classify each trade as a buy or a sell using the Lee and Ready (1991) algorithm.

    Quote rule: a trade above the mid of the latest prior quote on its exchange is a buy, and one
    below it is a sell. Trades at the mid or without a quote fall back to the tick test, which uses
    the direction of the last price change.
    """
    price = F.col("trade_pr")
    with_quotes = aggregate_as_of(
        trades.where(is_valid_price()).select(*IDENTITY_COLUMNS, price),
        quotes.where(is_two_sided()),
        VENUE_DAY_KEY,
        VENUE_ORDER,
        strict=True,
        bid_pr=latest("bid_pr"),
        ask_pr=latest("ask_pr"),
    )
    with_ticks = with_quotes.scan(old_pr=previous_non_null(price)).scan(
        tick=latest(thresholded_sign(price - F.col("old_pr"), 0.0))
    )
    quote_sign = thresholded_sign(price - mid_price())
    tick_sign = F.col("tick")
    sign = F.coalesce(quote_sign, tick_sign)
    side = F.when(sign > 0, "buy").when(sign < 0, "sell")
    basis = F.when(quote_sign.isNotNull(), "quote").when(tick_sign.isNotNull(), "tick")
    return with_ticks.rows.select(
        *IDENTITY_COLUMNS,
        price,
        "bid_pr",
        "ask_pr",
        side.otherwise("unknown").alias("side"),
        basis.otherwise("unknown").alias("basis"),
    )


def compute_trading_costs(
    trades: DataFrame, quotes: DataFrame, horizon: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Decompose the mean effective spread into price impact at ``horizon`` and realized spread.

    The pre-trade and post-trade mids are looked up in one scan, so quotes are shuffled only once.
    """
    offset = F.col("offset")
    mid_before = F.col("mid_before")
    lookups = (
        trades.where(is_valid_price())
        .select(*IDENTITY_COLUMNS, "trade_pr", F.col("event_tm").alias("trade_tm"))
        .withColumn("offset", F.explode(F.array(F.lit(-MICROSECOND), F.lit(horizon))))
        .withColumn("event_tm", F.col("trade_tm") + offset)
    )
    two_sided = quotes.where(is_two_sided())
    with_mids = (
        aggregate_as_of(
            lookups, two_sided, VENUE_DAY_KEY, VENUE_ORDER, mid=latest(mid_price())
        )
        .rows.groupBy(*VENUE_DAY_KEY, "trade_tm", "event_seq_nb", "trade_pr")
        .agg(
            F.min_by("mid", offset).alias("mid_before"),
            F.max_by("mid", offset).alias("mid_after"),
        )
        .where(mid_before.isNotNull())
    )
    sign = F.coalesce(thresholded_sign(F.col("trade_pr") - mid_before), F.lit(0))

    def avg_signed_spread_bps(price_col: str) -> Column:
        return F.avg(
            2 * BASIS_POINTS * sign * (F.col(price_col) - mid_before) / mid_before
        )

    return (
        with_mids.groupBy(*VENUE_DAY_KEY)
        .agg(
            F.count("*").alias("n_trades"),
            avg_signed_spread_bps("trade_pr").alias("effective_bps"),
            avg_signed_spread_bps("mid_after").alias("impact_bps"),
        )
        .withColumn("realized_bps", F.col("effective_bps") - F.col("impact_bps"))
    )


def estimate_roll_spreads(
    trades: DataFrame, max_spike: float = 0.25, min_pairs: int = 10
) -> DataFrame:
    """Estimate each symbol's daily spread from trades alone, using the Roll (1984) estimator.

    Bid-ask bounce gives price changes a negative serial covariance whose magnitude grows with the
    spread. The estimate is null if the covariance is not negative. An immediately reversed log
    return larger than ``max_spike`` is excluded and counted in ``n_bad_ticks``.
    """
    tick_returns = with_tick_returns(
        trades.where(is_valid_price()), F.col("trade_pr"), max_spike
    )
    return_bps = BASIS_POINTS * F.col("step")
    covariance = F.col("covariance")
    spread = F.when(covariance < -TOLERANCE, 2 * F.sqrt(-covariance))
    return (
        tick_returns.scan(old_step=previous_non_null(return_bps))
        .rows.groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.regr_count(return_bps, "old_step").alias("n_pairs"),
            F.covar_pop(return_bps, "old_step").alias("covariance"),
            F.count_if("is_bad_tick").alias("n_bad_ticks"),
        )
        .where(F.col("n_pairs") >= min_pairs)
        .select(
            *SYMBOL_DAY_KEY,
            "n_pairs",
            spread.alias("implied_spread_bps"),
            "n_bad_ticks",
        )
    )


def summarize_nearby_quotes(
    trades: DataFrame, quotes: DataFrame, max_offset: timedelta = SECOND
) -> DataFrame:
    """Return the symbol's quote counts, max bid and min ask within ``max_offset`` of each trade."""
    quote_stats = aggregate_before_and_after(
        trades.select(*IDENTITY_COLUMNS),
        quotes,
        SYMBOL_DAY_KEY,
        max_offset,
        quotes=count(),
        bid=window_max(F.when(is_valid_price("bid_pr"), F.col("bid_pr"))),
        ask=window_min(F.when(is_valid_price("ask_pr"), F.col("ask_pr"))),
    )
    return quote_stats.select(
        *IDENTITY_COLUMNS,
        F.zeroifnull("quotes_before").alias("quotes_before"),
        F.zeroifnull("quotes_after").alias("quotes_after"),
        F.greatest("bid_before", "bid_after").alias("max_bid_pr"),
        F.least("ask_before", "ask_after").alias("min_ask_pr"),
    )
