"""Queries that fit the models on a market archive. Predictive models hold out its last date."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import comovement
from tickloom.models.activity_forecast import forecast_activity
from tickloom.models.anomalies import score_anomalies
from tickloom.models.correction_risk import predict_corrections
from tickloom.models.garch import backtest_volatility, forecast_volatility
from tickloom.models.liquidity_tiers import assign_liquidity_tiers
from tickloom.models.price_discovery import compute_discovery_shares
from tickloom.models.quote_moves import predict_quote_moves
from tickloom.operators.calendar import last_trade_date
from tickloom.operators.versions import select_loadable_versions
from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import read_events, read_quotes, read_trades


def most_correlated_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """For each symbol, find the five others with the most correlated half-hourly returns.

    These are natural candidates for hedging and pairs trading.
    """
    return comovement.find_nearest_peers(
        comovement.return_series(read_quotes(spark, archive))
    )


def comovement_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Infer sectors from prices alone, as connected components of mutual nearest neighbors.

    Positions within one group are less diversified than they look.
    """
    return comovement.find_peer_groups(
        comovement.return_series(read_quotes(spark, archive))
    )


def market_factor_loadings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of all returns.

    This is the first factor of a risk model that needs no sector classification.
    """
    return comovement.compute_factor_loadings(
        comovement.return_series(read_quotes(spark, archive))
    )


def next_quote_move_model(spark: SparkSession, archive: str) -> DataFrame:
    """Score the last day's quotes with the predicted probability that the next quote is higher.

    An order can be delayed when the price is likely to move in its favor.
    """
    quotes = read_quotes(spark, archive)
    return predict_quote_moves(
        quotes, last_trade_date(quotes), new_workspace(spark, "quote-moves")
    )


def correction_risk_model(spark: SparkSession, archive: str) -> DataFrame:
    """Score the last trade date's records with the predicted probability of being superseded.

    Consumers can hold back high-risk records until they are final.
    """
    versions = select_loadable_versions(read_events(spark, archive))
    model_dir = new_workspace(spark, "correction-risk")
    return predict_corrections(versions, last_trade_date(versions), model_dir)


def trade_activity_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Return the forecast and actual trade counts per symbol and half-hour of the last day.

    A large order is best scheduled to follow the intraday trading profile.
    """
    return forecast_activity(
        read_trades(spark, archive), new_workspace(spark, "activity")
    )


def symbol_liquidity_tiers(spark: SparkSession, archive: str) -> DataFrame:
    """Assign every symbol with enough quotes to one of four liquidity tiers.

    Limits and alert thresholds can then be set per tier instead of per symbol.
    """
    return assign_liquidity_tiers(
        read_quotes(spark, archive), new_workspace(spark, "tiers")
    )


def volatility_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast the next day's volatility.

    Risk limits should tighten after a volatility shock and relax as it decays.
    """
    return forecast_volatility(read_quotes(spark, archive))


def volatility_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each symbol's forecast and a naive baseline with the last day's realized volatility.

    This shows whether the model is reliable enough for setting risk limits.
    """
    quotes = read_quotes(spark, archive)
    return backtest_volatility(quotes, last_trade_date(quotes))


def venue_price_leadership(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each exchange's share of price discovery for each symbol.

    The leading exchanges are the feeds to monitor; the others repeat their prices with a lag.
    """
    return compute_discovery_shares(read_quotes(spark, archive))


def market_anomaly_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an activity anomaly score per symbol, exchange and half-hour.

    The scores help prioritize investigations into manipulation and technical faults.
    """
    return score_anomalies(read_trades(spark, archive), read_quotes(spark, archive))
