"""Forecast each symbol's volatility with a GARCH(1,1) model (Bollerslev, 1986).

The variance of the next return is ``omega + alpha * last squared return + beta * last variance``.
"""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import (
    PERIOD_KEY,
    compute_mid_returns,
    compute_volatility_from_returns,
)
from tickloom.functions.clock import FIVE_MINUTES, calendar_day
from tickloom.runtime.scratch import checkpoint

# The search grid for alpha and for the persistence, alpha + beta, or how slowly a shock decays.
_ALPHAS = (0.02, 0.035, 0.05, 0.075, 0.1, 0.14, 0.2, 0.3)
_PERSISTENCES = (0.3, 0.5, 0.65, 0.8, 0.87, 0.92, 0.95, 0.97, 0.98, 0.99, 0.995)

_FORECAST_SCHEMA = (
    "symbol string, last_dt date, n_returns bigint, omega double, alpha double, beta double, "
    "long_run_vol double, forecast_vol double"
)


def forecast_volatility(
    quotes: DataFrame, period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return each symbol's parameters, long-run volatility, and next-day volatility forecast.

    The forecast is for the day after ``last_dt``. Volatilities are standard deviations of the log
    return over one day's quotes, with jumps fully included. A task holds a symbol's returns in
    memory, one per period, regardless of its quote count.
    """
    return _forecast_from_returns(compute_mid_returns(quotes, period))


def backtest_volatility(
    quotes: DataFrame, day: date | None, period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Forecast ``day`` from the days before it and compare with the realized volatility.

    The baseline is the symbol's most recent earlier realized volatility. Errors are log ratios to
    the realized volatility, so they are comparable across symbols, and null where either is zero.
    """
    returns = checkpoint(
        compute_mid_returns(
            quotes.where(F.col("trade_dt") <= calendar_day(day)), period
        )
    )
    in_training = F.col("trade_dt") < calendar_day(day)
    realized = F.col("realized_vol")
    daily_volatility = compute_volatility_from_returns(returns)
    actuals = daily_volatility.groupBy("symbol").agg(
        F.max_by(realized, F.when(in_training, F.col("trade_dt"))).alias(
            "baseline_vol"
        ),
        F.max(F.when(~in_training, realized)).alias("realized_vol"),
    )
    errors = (
        F.log(F.try_divide(f"{name}_vol", realized)).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return (
        _forecast_from_returns(returns.where(in_training))
        .join(actuals.where(realized.isNotNull()), "symbol")
        .select(
            "symbol", "n_returns", realized, "forecast_vol", "baseline_vol", *errors
        )
    )


def _forecast_from_returns(returns: DataFrame) -> DataFrame:
    return returns.groupBy("symbol").applyInArrow(_forecast_symbol, _FORECAST_SCHEMA)


def _forecast_symbol(returns: pa.Table) -> pa.Table:
    returns = returns.sort_by([(name, "ascending") for name in PERIOD_KEY])
    squared_returns = np.square(returns["log_return"].to_numpy())
    alpha = beta = long_run_variance = next_variance_ratio = 0.0
    if squared_returns.any():
        long_run_variance = squared_returns.mean()
        alpha, beta, next_variance_ratio = _fit_garch(
            squared_returns / long_run_variance
        )

    periods_per_day = round(len(returns) / len(returns["trade_dt"].unique()))
    variance_ratios = 1 + (next_variance_ratio - 1) * (alpha + beta) ** np.arange(
        periods_per_day
    )
    return pa.table(
        {
            "symbol": returns["symbol"][-1:],
            "last_dt": returns["trade_dt"][-1:],
            "n_returns": [len(returns)],
            "omega": [long_run_variance * (1 - alpha - beta)],
            "alpha": [alpha],
            "beta": [beta],
            "long_run_vol": [np.sqrt(long_run_variance * periods_per_day)],
            "forecast_vol": [np.sqrt(long_run_variance * variance_ratios.sum())],
        }
    )


def _fit_garch(squared_returns: np.ndarray) -> tuple[float, float, float]:
    """Return the maximum-likelihood alpha and beta on the grid, and the next variance.

    ``squared_returns`` must have mean 1. The constant-variance model is kept unless GARCH, with its
    two extra parameters, has a lower Akaike information criterion (AIC).
    """
    candidates = [(0.0, 0.0), *((a, p - a) for a in _ALPHAS for p in _PERSISTENCES)]
    alpha, beta = np.array(candidates).T
    variance = np.ones(len(candidates))
    aic = np.where(alpha > 0, 4.0, 0.0)
    for squared_return in squared_returns:
        aic += np.log(variance) + squared_return / variance
        variance = 1 + alpha * (squared_return - 1) + beta * (variance - 1)
    best = aic.argmin()
    return alpha[best], beta[best], variance[best]
