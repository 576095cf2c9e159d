"""Mid-price returns over fixed time intervals, and risk metrics derived from them."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import FIVE_MINUTES, HALF_HOUR, interval_start
from tickloom.functions.prices import is_two_sided, mid_price
from tickloom.operators.joins import with_group_aggregates
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER

PERIOD_KEY = ("trade_dt", "period_start")

# Minimum sample size for estimating a symbol's jump variation or co-movement with other symbols.
MIN_RETURNS = 10


def compute_mid_returns(quotes: DataFrame, period: timedelta) -> DataFrame:
    """Compute ``log_return`` between the last mids of successive periods, per symbol and day.

    Periods without a two-sided quote are skipped. Quotes are aggregated first, so the window
    processes only one row per period.
    """
    mids = (
        quotes.where(is_two_sided())
        .groupBy(
            *SYMBOL_DAY_KEY, interval_start("event_tm", period).alias("period_start")
        )
        .agg(F.max_by(mid_price(), F.struct(*TAPE_ORDER)).alias("mid"))
    )
    prev_mid = F.lag("mid").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("period_start")
    )
    returns = mids.withColumn("log_return", F.log(F.col("mid") / prev_mid))
    return returns.where(F.col("log_return").isNotNull()).drop("mid")


def compute_daily_volatility(
    quotes: DataFrame, period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute each symbol's daily realized volatility from its mid-price returns."""
    return compute_volatility_from_returns(compute_mid_returns(quotes, period))


def compute_volatility_from_returns(returns: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared returns per symbol and day, not annualized."""
    log_return = F.col("log_return")
    return returns.groupBy(*SYMBOL_DAY_KEY).agg(
        F.count("*").alias("n_returns"),
        F.sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
        F.max(F.abs(log_return)).alias("max_abs_return"),
    )


def compute_jump_variation(
    quotes: DataFrame, period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Decompose each symbol's daily variance into continuous and jump components.

    The continuous component is estimated by bipower variation (Barndorff-Nielsen and Shephard): a
    jump inflates the squared return but barely affects the product of adjacent absolute returns.
    """
    abs_return = F.abs("log_return")
    n_returns = F.count("*")
    prev_abs_return = F.lag(abs_return).over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("period_start")
    )
    bipower = math.pi / 2 * n_returns * F.avg(abs_return * F.col("earlier_size"))
    jump_share = 1 - F.try_divide("steady_variance", "realized_variance")
    return (
        compute_mid_returns(quotes, period)
        .withColumn("earlier_size", prev_abs_return)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            n_returns.alias("n_returns"),
            F.sum(abs_return * abs_return).alias("realized_variance"),
            bipower.alias("steady_variance"),
        )
        .where(F.col("n_returns") >= MIN_RETURNS)
        .withColumn("jump_share", F.greatest(jump_share, F.lit(0.0)))
    )


def compute_market_betas(quotes: DataFrame, period: timedelta = HALF_HOUR) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the equal-weighted market return."""
    symbol_ret = F.col("log_return")
    market_ret = F.col("market_return")

    def has_variance(series: Column) -> Column:
        return F.min(series) < F.max(series)

    return (
        with_group_aggregates(
            compute_mid_returns(quotes, period),
            PERIOD_KEY,
            market_return=F.avg(symbol_ret),
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            F.when(
                has_variance(market_ret), F.regr_slope(symbol_ret, market_ret)
            ).alias("beta"),
            F.when(
                has_variance(market_ret), F.regr_intercept(symbol_ret, market_ret)
            ).alias("alpha"),
            F.when(
                has_variance(market_ret) & has_variance(symbol_ret),
                F.regr_r2(symbol_ret, market_ret),
            ).alias("r_squared"),
        )
        .where(F.col("n_returns") >= MIN_RETURNS)
    )
