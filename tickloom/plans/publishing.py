"""Analytical job: publish enriched quotes from the store and restate them after late data."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickloom.operators.calendar import TradingCalendar, trade_dates
from tickloom.plans.checks import require_same_counts
from tickloom.plans.enrichment import (
    enrich_history,
    enrich_quotes,
    compute_prior_closes,
)
from tickloom.plans.merge import merge_events
from tickloom.schemas import QUOTE, TRADE
from tickloom.sources.store import (
    FEW_DATES_THRESHOLD,
    DatePartitionedTable,
    MarketStore,
)

log = logging.getLogger(__name__)


def publish_enriched_quotes(
    store: MarketStore,
    dates: Iterable[date] | None = None,
    dates_per_job: int = FEW_DATES_THRESHOLD,
) -> None:
    """Overwrite the enriched quotes for ``dates``: one for the nightly run, all for a backfill.

    Reads only the quotes and trades for those dates, plus the prior trading days' trades. Batching
    a long history by date keeps the closes small enough to broadcast, so quotes are shuffled once.
    Raises without overwriting the batch if a date's row count does not match its quote count.
    """
    store.recover()
    all_dates = store.quotes.dates() if dates is None else sorted(set(dates))
    calendar = TradingCalendar(store.spark, store.trades.dates())
    for offset in range(0, len(all_dates), dates_per_job):
        batch_dates = all_dates[offset : offset + dates_per_job]
        quotes = store.quotes.read(batch_dates)
        prior_trades = store.trades.read(
            filter(None, map(calendar.prior_day, batch_dates))
        )
        closes = compute_prior_closes(prior_trades, calendar.prior_days(batch_dates))
        enriched = enrich_quotes(quotes, store.trades.read(batch_dates), closes)
        _write_with_validation(enriched, quotes, batch_dates, store.enriched)


def publish_history(
    quotes: DataFrame, trades: DataFrame, table: DatePartitionedTable
) -> None:
    """Enrich and publish every date in ``quotes``, for history held outside a ``MarketStore``."""
    dates = trade_dates(quotes)
    _write_with_validation(enrich_history(quotes, trades, dates), quotes, dates, table)


def _write_with_validation(
    enriched: DataFrame,
    quotes: DataFrame,
    days: list[date],
    table: DatePartitionedTable,
) -> None:
    validate_row_counts = partial(require_same_counts, quotes, by=["trade_dt"])
    table.replace_checked(enriched, days, validate_row_counts, is_ordered=True)
    log.info("published %s to %s", ", ".join(map(str, days)), table.path)


def find_affected_dates(
    store: MarketStore, trade_dates: Iterable[date], quote_dates: Iterable[date]
) -> list[date]:
    """Return the dates to republish, given the dates whose trades or quotes have changed.

    Changed trades also affect the next trading day, whose moves are measured from their close.
    """
    calendar = TradingCalendar(store.spark, store.trades.dates())
    changed_trade_dates = set(trade_dates)
    changed_dates = changed_trade_dates.union(quote_dates)
    return [
        day
        for day in store.quotes.dates()
        if day in changed_dates or calendar.prior_day(day) in changed_trade_dates
    ]


def restate(late_events: DataFrame, store: MarketStore) -> list[date]:
    """Merge late-arriving events into the store, then republish and return the affected dates.

    The dates are derived from the events rather than from what the merge changed, so rerunning
    after an interruption completes the restatement.
    """
    dates_by_type = merge_events(late_events, store)
    affected_dates = find_affected_dates(
        store, dates_by_type[TRADE], dates_by_type[QUOTE]
    )
    publish_enriched_quotes(store, affected_dates)
    return affected_dates
