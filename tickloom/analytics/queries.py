"""Market report queries that run against a market data archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    activity,
    book,
    daily,
    execution,
    liquidity,
    quote_context,
    returns,
    snapshots,
    trailing,
)
from tickloom.analytics.backtest import backtest_signals
from tickloom.analytics.clipping import sigma_clip_prices
from tickloom.analytics.clock_bars import build_multi_interval_bars
from tickloom.analytics.move_bars import build_move_bars
from tickloom.analytics.tail_risk import compute_tail_risk
from tickloom.analytics.volume import compute_volume_by_exchange
from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import read_quotes, read_trades
from tickloom.sources.replay import restore_landing
from tickloom.sources.store import overwrite_date_partitions


def trade_price_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Write 1-, 5- and 30-minute bars to a table partitioned by trade date and read them back.

    Charts and most analyses use these bars rather than individual trades.
    """
    bars = build_multi_interval_bars(read_trades(spark, archive))
    sort_cols = ["bar_minutes", "symbol", "bar_start"]
    return overwrite_date_partitions(
        bars, new_workspace(spark, "bars"), file_order=sort_cols
    ).read()


def price_move_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build bars that close when the price moves more than 1% from the open.

    Unlike time bars, their frequency rises and falls with volatility.
    """
    return build_move_bars(read_trades(spark, archive))


def daily_symbol_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each symbol's daily prices, overnight gap and return.

    Provides a single performance row per symbol and day.
    """
    return daily.summarize_days(read_trades(spark, archive))


def top_movers(spark: SparkSession, archive: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers.

    These lead the morning report, and bad closing ticks show up here first.
    """
    return daily.rank_movers(read_trades(spark, archive))


def last_known_close(spark: SparkSession, archive: str) -> DataFrame:
    """Forward-fill closing prices over days without trades and report their age.

    Needed to value positions in thinly traded symbols.
    """
    return daily.forward_fill_closes(read_trades(spark, archive))


def intraday_drawdown(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the maximum intraday drawdown per symbol and day.

    This is a buyer's worst-case loss that day, which the open and close do not show.
    """
    return daily.compute_max_drawdowns(read_trades(spark, archive))


def sigma_clipped_prices(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's daily mean, low and high, excluding outliers.

    Otherwise a single bad tick at ten times the price would become the day's high.
    """
    return sigma_clip_prices(read_trades(spark, archive))


def rolling_price_bands(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trade with its symbol's trailing 30-minute low, high and deviation.

    The bands show whether a move away from the average is large for that symbol.
    """
    return trailing.compute_price_bands(read_trades(spark, archive))


def moving_average_crossovers(spark: SparkSession, archive: str) -> DataFrame:
    """Find crossovers of each symbol's 5-minute and 30-minute moving averages.

    Crossovers are a common trend reversal signal.
    """
    return trailing.find_average_crossovers(read_trades(spark, archive))


def time_decayed_average(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trade with an exponentially weighted average price (30-minute half-life).

    Unlike a fixed-window average, it does not jump when an old trade leaves the window.
    """
    return trailing.compute_decayed_average(read_trades(spark, archive))


def off_market_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Find trades priced more than 5% away from the average of the preceding 30 minutes.

    These are candidates for cancellation as erroneous trades.
    """
    return trailing.find_off_market_trades(read_trades(spark, archive))


def venue_market_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each exchange's share of trades and quotes at three aggregation levels.

    Distinguishes exchanges that trade a symbol from those that only quote it.
    """
    return activity.compute_market_shares(
        read_trades(spark, archive), read_quotes(spark, archive)
    )


def unusual_trading_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Find 30-minute intervals in which a symbol's trade count reached three times its baseline.

    The baseline uses the same time of day, so normal activity at the open is not flagged.
    """
    return activity.find_activity_spikes(read_trades(spark, archive))


def consolidated_best_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the best bid and offer (BBO) across exchanges after every quote update.

    These are the prices at which an order could have been filled.
    """
    return book.compute_best_bid_offer(read_quotes(spark, archive))


def locked_crossed_periods(spark: SparkSession, archive: str) -> DataFrame:
    """Find periods in which the best bid equaled or exceeded the best ask.

    These should resolve immediately, so a long period suggests a lagging or stalled exchange.
    """
    return book.find_locked_or_crossed_periods(read_quotes(spark, archive))


def venue_time_at_best(spark: SparkSession, archive: str) -> DataFrame:
    """Compute how long each exchange quoted the best bid and the best ask.

    Helps prioritize exchanges for order routing.
    """
    return book.compute_time_at_best(read_quotes(spark, archive))


def trade_throughs(spark: SparkSession, archive: str) -> DataFrame:
    """Find trades executed at a worse price than another exchange was quoting.

    Each is a potential best execution violation.
    """
    trades = read_trades(spark, archive)
    quotes = read_quotes(spark, archive)
    return book.find_trade_throughs(trades, quotes)


def time_weighted_spread(spark: SparkSession, archive: str) -> DataFrame:
    """Compute quoted spread and depth, weighted by quote duration.

    An unweighted mean would be dominated by bursts of quotes too short-lived to trade against.
    """
    return liquidity.compute_time_weighted_spreads(read_quotes(spark, archive))


def stale_quotes(spark: SparkSession, archive: str) -> DataFrame:
    """Find quotes not updated for over five minutes while other exchanges sent 50 or more quotes.

    Detects a feed that has stalled for one symbol but is still updating others.
    """
    return liquidity.find_stale_quotes(read_quotes(spark, archive))


def order_flow_imbalance(spark: SparkSession, archive: str) -> DataFrame:
    """Compute order flow imbalance (net buying pressure) per symbol and 5-minute interval.

    It explains short-term price moves better than trade counts do.
    """
    return liquidity.compute_order_flow_imbalance(read_quotes(spark, archive))


def trade_direction(spark: SparkSession, archive: str) -> DataFrame:
    """Match each trade to the prevailing quote and classify it as a buy or a sell.

    The feeds do not report the aggressor side.
    """
    return execution.classify_trades(
        read_trades(spark, archive), read_quotes(spark, archive)
    )


def execution_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Compute effective spread and 5-minute price impact per symbol, exchange and day.

    Used to compare actual trading costs across exchanges.
    """
    return execution.compute_trading_costs(
        read_trades(spark, archive), read_quotes(spark, archive)
    )


def trade_implied_spread(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each symbol's daily spread from its trades, for days without usable quotes.

    Also provides an independent check on the quoted spread.
    """
    return execution.estimate_roll_spreads(read_trades(spark, archive))


def quotes_around_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize quote activity in the second before and after each trade.

    Heavy quoting just before a trade and none after it is an indicator of spoofing.
    """
    return execution.summarize_nearby_quotes(
        read_trades(spark, archive), read_quotes(spark, archive)
    )


def quotes_with_venue_last_trade(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each quote with the last trade on the same exchange and that trade's age.

    The age indicates how stale the last price is.
    """
    quotes = read_quotes(spark, archive)
    trades = read_trades(spark, archive)
    return quote_context.with_venue_last_trade(quotes, trades)


def quotes_with_next_trade(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each quote with its symbol's next trade price and moving average.

    Suitable for research and training labels, but never for signals, because of look-ahead bias.
    """
    return quote_context.with_next_trade(
        read_quotes(spark, archive), read_trades(spark, archive)
    )


def quotes_vs_prior_day_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each quote to the prior day's trade prices on the same exchange.

    A full day's price distribution is a more robust benchmark than a single close.
    """
    return quote_context.compare_to_prior_day_trades(
        read_quotes(spark, archive), read_trades(spark, archive)
    )


def market_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Sample each symbol's last trade and quote every five minutes.

    Aligned timestamps allow comparisons and joins across symbols.
    """
    return snapshots.take_snapshots(
        read_trades(spark, archive), read_quotes(spark, archive)
    )


def market_breadth(spark: SparkSession, archive: str) -> DataFrame:
    """Count advancing, declining and unchanged symbols every 30 minutes.

    Distinguishes market-wide moves from moves in only a few symbols.
    """
    return snapshots.compute_market_breadth(read_trades(spark, archive))


def realized_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from 5-minute returns.

    Uses mid prices to exclude bid-ask bounce.
    """
    return returns.compute_daily_volatility(read_quotes(spark, archive))


def price_jump_share(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the share of each symbol's daily variance attributable to jumps.

    Continuous volatility tends to persist while jumps do not, which matters for risk limits.
    """
    return returns.compute_jump_variation(read_quotes(spark, archive))


def symbol_market_beta(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each symbol's market beta from 30-minute returns.

    Beta gives the market hedge ratio for a position.
    """
    return returns.compute_market_betas(read_quotes(spark, archive))


def crossover_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's daily P&L from trading one share on its moving-average crossovers.

    Shows whether the signal is profitable after spread costs.
    """
    signals = trailing.find_average_crossovers(read_trades(spark, archive))
    return backtest_signals(signals, read_quotes(spark, archive))


def portfolio_tail_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Compute 95% VaR and expected shortfall per symbol and for an equal-weighted portfolio.

    Identifies the symbols that drive the portfolio's worst 30-minute returns.
    """
    return compute_tail_risk(read_quotes(spark, archive))


def volume_weighted_prices(spark: SparkSession, archive: str) -> DataFrame:
    """Compute volume and VWAP per symbol, exchange and day from the landing files.

    Some exchanges send trade sizes, which the event lake does not store.
    """
    return compute_volume_by_exchange(restore_landing(spark, archive).read())
