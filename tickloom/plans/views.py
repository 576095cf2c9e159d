"""Expose the tables and enrichment stages as temporary views for SQL users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.calendar import TradingCalendar
from tickloom.plans.enrichment import (
    compute_prior_closes,
    with_price_moves,
    with_trade_context,
)
from tickloom.sources.archive import History

_COVERAGE_REPORT_SQL = """
    SELECT trade_dt,
           exchange,
           count(*) AS n_quotes,
           count(DISTINCT symbol) AS n_symbols,
           count_if(last_trade_pr IS NULL) AS without_last_trade,
           count_if(close_pr IS NULL) AS without_close
    FROM quote_movement
    GROUP BY trade_dt, exchange
"""


def register_views(
    all_trades: History, all_quotes: History, dates: Sequence[date] | None = None
) -> None:
    """Register both tables and the three enrichment stages as temporary views.

    With ``dates``, the views cover only those dates; the only extra data read is prior-day trades.
    """
    calendar = TradingCalendar(all_trades.spark, all_trades.dates())
    view_dates = {*calendar.days, *all_quotes.dates()} if dates is None else set(dates)
    trades = all_trades.read(dates)
    quotes = all_quotes.read(dates)
    prior_trades = all_trades.read(
        set(filter(None, map(calendar.prior_day, view_dates)))
    )
    closes = compute_prior_closes(prior_trades, calendar.prior_days(view_dates))
    trades_with_avg, quotes_with_trade = with_trade_context(quotes, trades)
    views = {
        "trades": trades,
        "quotes": quotes,
        "trade_mov_avg": trades_with_avg,
        "prior_close": closes,
        "quote_movement": with_price_moves(quotes_with_trade, closes),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def build_coverage_report(spark: SparkSession) -> DataFrame:
    """Count quotes missing a last trade or a close, by date and exchange.

    Call :func:`register_views` first.
    """
    return spark.sql(_COVERAGE_REPORT_SQL)
