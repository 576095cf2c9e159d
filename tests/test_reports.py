"""Tests for reports, using synthetic data with expected results computed independently of SQL."""

import math
import random
from bisect import bisect_right
from datetime import timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.market import FRIDAY, MONDAY, TUESDAY, at, make_df, make_quote, make_trade
from tickloom.analytics import book, execution, returns, trailing
from tickloom.analytics.move_bars import build_move_bars
from tickloom.audits import delivery, numbering, rates, validation
from tickloom.audits.landed_files import find_redeliveries
from tickloom.functions.clock import FIVE_MINUTES, MINUTE, SECOND
from tickloom.schemas import QUOTE_SCHEMA, TRADE_SCHEMA


def make_trade_series(prices, interval: timedelta = SECOND) -> list[dict]:
    return [
        {
            **make_trade("00:00", float(price), number=seq_nb),
            "event_tm": at("10:00") + seq_nb * interval,
        }
        for seq_nb, price in enumerate(prices)
    ]


def test_finds_sequence_gaps_within_and_across_bitmap_words(any_spark):
    rng = random.Random(0)
    seq_numbers = sorted(
        {*rng.sample(range(-200, 200), 300), *range(256, 512), 2**40, 2**63 - 1}
    )
    records_df = make_df(
        any_spark,
        [make_trade("10:00", None, number=seq_nb) for seq_nb in seq_numbers * 2],
    )
    gaps = [
        (a + 1, b - 1, b - a - 1)
        for a, b in zip(seq_numbers, seq_numbers[1:])
        if b - a > 1
    ]
    expected = [(MONDAY, "AAA", "X", *gap) for gap in gaps]
    assert_same_rows(numbering.find_missing_sequence_numbers(records_df), expected)


def test_reports_timestamp_of_sequence_reset(spark):
    records = [make_trade(f"10:0{n}", 1.0, number=n) for n in (1, 2, 3)] + [
        make_quote("10:03", number=3)
    ]
    records += [make_quote(f"14:0{n}", number=n) for n in (1, 2)]
    expected = [(MONDAY, "AAA", "X", 2, 1, 2, at("14:01"))]
    assert_same_rows(
        numbering.find_reused_sequence_numbers(make_df(spark, records)), expected
    )


def test_peak_rates_use_sliding_windows(any_spark):
    rng, records, expected = random.Random(1), [], []
    for exchange, n_quarter_seconds in {
        "DENSE": 40,
        "EVEN": 900,
        "SPARSE": 90_000,
    }.items():
        times = sorted(
            at("10:00") + rng.randrange(n_quarter_seconds) * SECOND / 4
            for _ in range(400)
        )
        records += [
            {**make_quote("00:00", exchange=exchange), "event_tm": time}
            for time in times
        ]
        peaks = []
        for window_size in (SECOND, MINUTE):
            counts = [
                bisect_right(times, time) - bisect_right(times, time - window_size)
                for time in times
            ]
            peaks += [max(counts), times[counts.index(max(counts))]]
        expected.append((MONDAY, exchange, 400, *peaks))
    assert_same_rows(rates.compute_peak_rates(make_df(any_spark, records)), expected)


def test_shortfalls_include_missing_days_but_not_days_before_first_delivery(spark):
    counts = {"X": (9, 9, 4), "Y": (4, 0, 4), "NEW": (0, 0, 1)}
    records = [
        make_quote("10:00", exchange=exchange, day=day)
        for exchange, daily_counts in counts.items()
        for day, count in zip((FRIDAY, MONDAY, TUESDAY), daily_counts)
        for _ in range(count)
    ]
    expected = [(MONDAY, "Y", 0, 4.0), (TUESDAY, "X", 4, 9.0)]
    assert_same_rows(delivery.find_volume_shortfalls(make_df(spark, records)), expected)


def test_shortfalls_include_every_day_of_long_outage(spark):
    days = [MONDAY + timedelta(days=offset) for offset in range(12)]
    records = [make_quote("10:00", day=day) for day in days]
    records += [
        make_quote("10:00", exchange="Y", day=day) for day in days[:5] + days[11:]
    ]
    expected = [(day, "Y", 0, 1.0) for day in days[5:11]]
    assert_same_rows(delivery.find_volume_shortfalls(make_df(spark, records)), expected)


def test_misspelt_symbols_map_to_most_frequent_spelling(spark):
    records = [
        make_quote("10:00", symbol=symbol)
        for symbol in ("Ab", "Ab", "AB", " ab ", "A B", "")
    ]
    result_df = validation.find_misspelt_symbols(make_df(spark, records)).select(
        "symbol", "usual_symbol"
    )
    assert_same_rows(result_df, [("AB", "Ab"), (" ab ", "Ab")])


def test_redelivery_requires_same_lines_with_same_frequencies(spark):
    files = {"first": "aab", "reordered": "aba", "other-counts": "abb", "part": "ab"}
    lines_df = spark.createDataFrame(
        [("csv", MONDAY, name, line) for name, text in files.items() for line in text],
        "feed string, landing_dt date, file_path string, line string",
    )
    assert_same_rows(
        find_redeliveries(lines_df), [("csv", MONDAY, "reordered", "first", 3)]
    )


def test_best_bid_offer_sums_tied_sizes_and_excludes_withdrawn_sides(spark):
    max_int32 = 2**31 - 1
    quotes = [
        make_quote("10:00", 10.0, 11.0, (max_int32, 1)),
        make_quote("10:01", 10.0, 12.0, (max_int32, 2), exchange="Y"),
        make_quote("10:02", None, 11.0, (5, 0)),
    ]
    assert_same_rows(
        book.compute_best_bid_offer(make_df(spark, quotes, QUOTE_SCHEMA)).drop(
            "trade_dt", "symbol"
        ),
        [
            (at("10:00"), 10.0, max_int32, 11.0, 1),
            (at("10:01"), 10.0, 2 * max_int32, 11.0, 1),
            (at("10:02"), 10.0, max_int32, 12.0, 2),
        ],
    )


@pytest.mark.parametrize("move", [0.002, 0.03])
def test_move_bars_match_sequential_reference(cramped_spark, move):
    prices = (
        (100 + np.random.default_rng(2).normal(0, 0.2, 2_000).cumsum())
        .round(2)
        .tolist()
    )
    expected, bar_prices = [], []
    for index, price in enumerate(prices):
        bar_prices.append(price)
        exceeds_threshold = abs(price / bar_prices[0] - 1) > move + 1e-9
        if exceeds_threshold or index == len(prices) - 1:
            expected.append(
                (
                    len(expected) + 1,
                    bar_prices[0],
                    price,
                    len(bar_prices),
                    exceeds_threshold,
                )
            )
            bar_prices = []
    bars_df = build_move_bars(
        make_df(cramped_spark, make_trade_series(prices), TRADE_SCHEMA), move
    )
    assert_same_rows(
        bars_df.select("bar_nb", "open_pr", "close_pr", "n_trades", "complete"),
        expected,
    )


def test_decayed_average_is_numerically_stable_over_thousands_of_half_lives(spark):
    prices = np.random.default_rng(3).uniform(1, 100, 1_000)
    expected = [
        (
            index,
            float(
                np.average(
                    prices[: index + 1], weights=0.125 ** np.arange(index, -1, -1)
                )
            ),
        )
        for index in range(len(prices))
    ]
    result_df = trailing.compute_decayed_average(
        make_df(spark, make_trade_series(prices, 3 * SECOND), TRADE_SCHEMA), SECOND
    )
    assert_same_rows(result_df.select("event_seq_nb", "decayed_avg_pr"), expected)


def test_roll_estimator_recovers_spread_despite_bad_tick(spark):
    rng = np.random.default_rng(4)
    prices = 100 + rng.normal(0, 0.01, 5_000).cumsum() + rng.choice([-0.1, 0.1], 5_000)
    prices[77] *= 10
    [row] = execution.estimate_roll_spreads(
        make_df(spark, make_trade_series(prices), TRADE_SCHEMA)
    ).collect()
    assert row.implied_spread_bps == pytest.approx(20, rel=0.05)
    assert row.n_bad_ticks == 1


def test_roll_estimator_includes_persistent_price_jump(spark):
    prices = [100, 110] * 6 + [150, 140] * 6
    returns_bps = 10_000 * np.diff(np.log(prices))
    expected_spread = 2 * math.sqrt(
        -np.cov(returns_bps[1:], returns_bps[:-1], bias=True)[0, 1]
    )
    result_df = execution.estimate_roll_spreads(
        make_df(spark, make_trade_series(prices), TRADE_SCHEMA)
    )
    assert_same_rows(result_df, [(MONDAY, "AAA", 22, expected_spread, 0)])


def test_jump_variation_detects_single_large_return(spark):
    quotes = []
    for symbol, jump in {"SMOOTH": 0.0, "JUMPY": 0.1}.items():
        for period in range(60):
            mid = 100 * math.exp(0.001 * (period % 2) + jump * (period > 30))
            record = make_quote("00:00", mid, mid, symbol=symbol)
            quotes.append({**record, "event_tm": at("10:00") + period * FIVE_MINUTES})
    jumpy_row, smooth_row = sorted(
        returns.compute_jump_variation(make_df(spark, quotes, QUOTE_SCHEMA)).collect()
    )
    assert jumpy_row.jump_share > 0.9
    assert smooth_row.jump_share == 0
