"""Tests for catalog queries, using synthetic market data small enough to verify by hand."""

import math
import random

import pytest

from tests.compare import assert_same_rows
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    at,
    to_feed_line,
    make_quote,
    make_trade,
    write_archive,
)
from tickloom.catalog import QUERIES
from tickloom.functions.clock import HALF_HOUR, SECOND


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, columns: str, **tables):
        return QUERIES[name](spark, write_archive(tmp_path, **tables)).select(
            *columns.split()
        )

    return run_query


def test_latest_quote_per_sequence_keeps_ties_and_ignores_exchange(run):
    events = [
        make_quote("10:00", 1.0, arrived="11:00"),
        make_quote("10:05", 2.0, arrived="12:00", exchange="Y"),
        make_quote("10:00", math.nan, arrived="12:00"),
        make_quote("10:00", 4.0, number=None),
        make_quote("10:00", None, number=2),
        make_trade("10:00", 9.0, arrived="13:00"),
    ]
    result_df = run("latest_quote_per_sequence", "bid_pr", common_events=events)
    assert_same_rows(result_df, [(2.0,), (math.nan,), (None,)])


def test_quote_trade_union_uses_inclusive_30_minute_window_and_keeps_quote_with_same_key(
    run,
):
    times = ("10:00", "10:30", "10:30:00.000001", "11:00", "11:30:00.000001")
    trades = [
        make_trade(time, price)
        for time, price in zip(times, (2.0, 4.0, None, math.nan, 8.0))
    ]
    result_df = run(
        "quote_trade_union",
        "rec_type event_tm mov_avg_pr",
        eod_trades=trades,
        eod_quotes=[make_quote("10:00")],
    )
    averages = zip(map(at, times), (2.0, 3.0, 4.0, math.nan, 8.0))
    assert_same_rows(
        result_df, [("Q", at("10:00"), None), *(("T", *row) for row in averages)]
    )


def test_next_trade_matches_same_timestamp_or_later_day_and_skips_null_prices(run):
    trades = [
        make_trade("10:00", 2.0),
        make_trade("10:10", None),
        make_trade("10:00", math.nan, day=TUESDAY),
    ]
    quotes = [
        make_quote("15:00", day=FRIDAY),
        make_quote("10:00", number=2),
        make_quote("10:00:00.000001", number=3),
        make_quote("11:00", number=4, day=TUESDAY),
    ]
    columns = "event_seq_nb next_trade_pr next_mov_avg_pr"
    result_df = run(
        "quotes_with_next_trade", columns, eod_trades=trades, eod_quotes=quotes
    )
    assert_same_rows(
        result_df, [(1, 2.0, 2.0), (2, 2.0, 2.0), (3, math.nan, 2.0), (4, None, None)]
    )


def test_merge_preview_reports_action_per_record(run):
    stored_trades = [
        make_trade("10:00", 1.0, number=seq_nb, arrived="12:00") for seq_nb in (1, 2, 3)
    ]
    arrivals = [(1, "13:00"), (1, "11:00"), (2, "12:00"), (3, "11:00"), (4, "11:00")]
    events = [
        make_trade("10:00", 2.0, number=seq_nb, arrived=time)
        for seq_nb, time in arrivals
    ]
    result_df = run(
        "eod_merge_preview",
        "event_seq_nb incoming_rows action",
        eod_trades=stored_trades,
        common_events=[
            *events,
            make_quote("10:00", number=3),
            make_trade("10:00", 1.0, number=None),
        ],
    )
    actions = [(1, 2, "update"), (2, 1, "replay"), (3, 1, "stale")]
    assert_same_rows(result_df, [*actions, (4, 1, "insert"), (3, 1, "insert")])


def test_trade_through_requires_earlier_active_quote_from_another_exchange(run):
    quotes = [
        make_quote("09:00", 10.0, 10.1),
        *(make_quote("09:00", 9.0, 11.0, exchange=exchange) for exchange in "YZ"),
        make_quote("09:00", 9.5, math.nan, (0, 100), exchange="W"),
        make_quote("10:00", 9.0, 10.5, exchange="V"),
    ]
    trades = [
        make_trade("10:00", price, number=n)
        for n, price in enumerate((12.0, 11.0, 8.0, None))
    ]
    columns = "side trade_pr better_pr better_exchange"
    result_df = run("trade_throughs", columns, eod_trades=trades, eod_quotes=quotes)
    assert_same_rows(result_df, [("ask", 12.0, 11.0, "Y"), ("bid", 8.0, 9.0, "Y")])


def test_consolidated_book_handles_hundreds_of_exchanges(run):
    rng = random.Random(0)
    quotes = []
    latest_bids = {}
    expected = []
    for index in range(900):
        exchange = f"E{rng.randrange(300)}"
        bid = rng.choice([None, *map(float, range(1, 60))])
        time, latest_bids[exchange] = at("10:00") + index * SECOND, bid
        quotes.append({**make_quote("10:00", bid, exchange=exchange), "event_tm": time})
        best_bid = max(filter(None, latest_bids.values()), default=None)
        expected.append(
            (
                time,
                best_bid,
                best_bid and 100 * list(latest_bids.values()).count(best_bid),
            )
        )
    columns = "event_tm best_bid_pr best_bid_size"
    assert_same_rows(
        run("consolidated_best_quotes", columns, eod_quotes=quotes), expected
    )


def test_quote_not_updated_before_close_is_stale(run):
    frequent_quotes = [
        make_quote(f"10:{minute:02}", exchange="Y", number=minute)
        for minute in range(1, 52)
    ]
    sparse_quotes = [
        make_quote("10:00"),
        make_quote("10:00", exchange="Z"),
        make_quote("10:50:30", exchange="Z"),
    ]
    result_df = run(
        "stale_quotes",
        "exchange replaced_tm other_quotes",
        eod_quotes=frequent_quotes + sparse_quotes,
    )
    assert_same_rows(result_df, [("X", None, 53), ("Z", at("10:50:30"), 50)])


def test_sigma_clipping_iterates_until_no_outliers_remain(run):
    prices = [9.0, 11.0] * 10 + [30.0, 1000.0, math.nan, None, -1.0]
    trades = [make_trade("10:00", price, number=n) for n, price in enumerate(prices)]
    columns = "n_trades n_kept n_rounds mean_pr low_pr high_pr"
    result_df = run("sigma_clipped_prices", columns, eod_trades=trades)
    assert_same_rows(result_df, [(22, 20, 2, 10.0, 9.0, 11.0)])


def test_trade_direction_uses_midpoint_with_tick_rule_fallback(run):
    trades = [
        make_trade(f"10:0{n}", price, number=n)
        for n, price in enumerate((11.0, 10.0, 10.5))
    ]
    result_df = run(
        "trade_direction",
        "trade_pr side",
        eod_trades=trades,
        eod_quotes=[make_quote("09:59")],
    )
    assert_same_rows(result_df, [(11.0, "buy"), (10.0, "sell"), (10.5, "buy")])


def test_effective_spread_uses_prior_mid_and_impact_uses_mid_after_five_minutes(run):
    mids = {"09:59": 100.0, "10:00": 500.0, "10:05": 100.25, "10:05:00.000001": 900.0}
    result_df = run(
        "execution_quality",
        "n_trades effective_bps impact_bps realized_bps",
        eod_trades=[
            make_trade("09:59", 100.0),
            make_trade("10:00", 101.0),
            make_trade("10:01", math.nan),
        ],
        eod_quotes=[make_quote(time, mid, mid) for time, mid in mids.items()],
    )
    assert_same_rows(result_df, [(1, 200.0, 50.0, 150.0)])


def test_backtest_fills_at_next_quote_and_closes_at_last_quote(run):
    prices = {"10:00": 10.0, "10:10": 8.0, "10:20": 20.0, "10:26": 1.0}
    quotes = [
        make_quote("10:20", 1.0, 2.0),
        make_quote("10:21", 10.0, 11.0),
        make_quote("10:27", 14.0, 16.0),
    ]
    result_df = run(
        "crossover_backtest",
        "n_fills shares_traded net_pnl spread_cost",
        eod_trades=[make_trade(time, price) for time, price in prices.items()],
        eod_quotes=quotes,
    )
    assert_same_rows(result_df, [(3, 4, -11.0 + 2 * 14.0 - 16.0, 0.5 + 2.0 + 1.0)])


def test_tail_risk_of_rising_symbol_includes_periods_with_missing_returns(run):
    mids = {
        "FALLS": [100.0] * 12 + [80.0],
        "RISES": [2.0**period for period in range(11)],
    }
    quotes = [
        {
            **make_quote("09:00", mid, mid, symbol=symbol),
            "event_tm": at("09:00") + period * HALF_HOUR,
        }
        for symbol, series in mids.items()
        for period, mid in enumerate(series)
    ]
    columns = "symbol n_scenarios value_at_risk contribution portfolio_shortfall"
    result_df = run("portfolio_tail_risk", columns, eod_quotes=quotes)
    assert_same_rows(
        result_df, [("FALLS", 12, 0.2, 0.1, 0.1), ("RISES", 12, 0.0, 0.0, 0.1)]
    )


def test_volume_counts_accepted_version_of_each_trade_with_valid_size(run):
    def make_feed_lines(feed, *records_with_sizes):
        for record, size in records_with_sizes:
            line = to_feed_line(feed, record)
            line = (
                f"{line},{size}" if feed == "csv" else f'{line[:-1]}, "size": {size}}}'
            )
            yield {"file_path": feed, "landing_dt": MONDAY, "line": line}

    x_trade = make_trade("10:00", 10.0)
    y_trade = make_trade("10:00", 20.0, exchange="Y")
    correction = {**x_trade, "arrival_tm": at("18:00")}
    invalid_size_trade = {**y_trade, "event_seq_nb": 2}
    result_df = run(
        "volume_weighted_prices",
        "exchange n_trades volume vwap_pr volume_share symbol_vwap_pr",
        csv_lines=make_feed_lines(
            "csv", (x_trade, 900), (correction, 100), (correction, 100)
        ),
        json_lines=make_feed_lines("json", (y_trade, 300), (invalid_size_trade, '"5"')),
    )
    assert_same_rows(
        result_df, [("X", 1, 100, 10.0, 0.25, 17.5), ("Y", 2, 300, 20.0, 0.75, 17.5)]
    )
