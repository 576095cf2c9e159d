"""Historical value at risk and expected shortfall of an equally weighted portfolio."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.returns import MIN_RETURNS, PERIOD_KEY, compute_mid_returns
from tickloom.functions.clock import HALF_HOUR
from tickloom.runtime.scratch import checkpoint


def compute_tail_risk(
    quotes: DataFrame, confidence: float = 0.95, period: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute each held symbol's standalone tail risk and its contribution to portfolio risk.

    Each historical period is a scenario in which a symbol with no return has zero loss. These
    zeros are counted rather than materialized as rows. Each symbol and the portfolio tail have at
    most one row per period, regardless of quote volume.
    """
    symbol_window = Window.partitionBy("symbol")
    loss = F.col("loss")
    losses = checkpoint(
        compute_mid_returns(quotes, period)
        .withColumns(
            {
                "loss": -F.expm1("log_return"),
                "n_returns": F.count("*").over(symbol_window),
            }
        )
        .where(F.col("n_returns") >= MIN_RETURNS)
    )
    n_symbols, n_scenarios = losses.agg(
        F.count_distinct("symbol"), F.count_distinct(*PERIOD_KEY)
    ).first()
    n_tail = math.ceil(n_scenarios * (1 - Fraction(str(confidence))))

    scenarios = losses.groupBy(*PERIOD_KEY).agg(
        (F.sum(loss) / n_symbols).alias("portfolio_loss")
    )
    tail = checkpoint(
        scenarios.orderBy(F.desc("portfolio_loss"), *PERIOD_KEY).limit(n_tail)
    )
    portfolio_var, portfolio_shortfall = tail.agg(
        F.min("portfolio_loss"), F.avg("portfolio_loss")
    ).first()

    def mean_tail_loss(is_in_tail: Column) -> Column:
        return F.sum(F.when(is_in_tail, loss).otherwise(0)) / n_tail

    zero_loss_offset = F.when(loss < 0, n_scenarios - F.col("n_returns")).otherwise(0)
    loss_rank = F.col("place")
    return (
        losses.withColumn(
            "place",
            F.row_number().over(symbol_window.orderBy(-loss)) + zero_loss_offset,
        )
        .join(F.broadcast(tail), list(PERIOD_KEY), "left")
        .groupBy("symbol")
        .agg(
            F.lit(n_scenarios).cast("long").alias("n_scenarios"),
            F.zeroifnull(F.max(F.when(loss_rank == n_tail, loss))).alias(
                "value_at_risk"
            ),
            mean_tail_loss(loss_rank <= n_tail).alias("expected_shortfall"),
            (mean_tail_loss(F.isnotnull("portfolio_loss")) / n_symbols).alias(
                "contribution"
            ),
            F.lit(portfolio_var).cast("double").alias("portfolio_var"),
            F.lit(portfolio_shortfall).cast("double").alias("portfolio_shortfall"),
        )
    )
