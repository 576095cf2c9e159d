"""Tests comparing shared operators with brute-force results, for sliced and unsliced groups."""

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    make_df,
    make_quote,
    make_trade,
    values,
)
from tickloom.functions.clock import HALF_HOUR, MICROSECOND, MINUTE
from tickloom.operators import ordered
from tickloom.operators.asof import (
    aggregate_as_of,
    aggregate_before_and_after,
    aggregate_over_span,
)
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import broadcast_if_small, with_group_aggregates
from tickloom.operators.ordered import OrderedGroups, WindowFrame
from tickloom.operators.vectors import Vectors
from tickloom.operators.versions import get_latest_versions, select_loadable_versions
from tickloom.schemas import RECORD_SCHEMA, SYMBOL_DAY_KEY, TRADE_SCHEMA, VENUE_ORDER


def random_trades(seed: int, count: int = 300) -> list[dict]:
    """Generate sorted trades with a skewed symbol, tied timestamps and long runs of null prices."""
    rng, trades = random.Random(seed), []
    for seq_nb in range(count):
        minute = rng.choice((0, 0, 0, 1, 29, 30, 31, 60, 61, 200))
        price = (
            None
            if minute in (29, 30) or rng.random() < 0.3
            else float(rng.randint(-5, 99))
        )
        symbol = rng.choice(("HOT", "HOT", "HOT", "", None))
        record = make_trade("09:00", price, symbol=symbol, number=seq_nb)
        trades.append({**record, "event_tm": at("09:00") + minute * MINUTE})
    return sorted(trades, key=lambda row: (row["event_tm"], row["event_seq_nb"]))


def get_prices(trades: list[dict], symbol: str | None) -> list[float]:
    return [
        t["trade_pr"]
        for t in trades
        if t["symbol"] == symbol and t["trade_pr"] is not None
    ]


def sum_or_none(numbers: list[float]) -> float | None:
    return sum(numbers) if numbers else None


def last_or_none(numbers: list[float]) -> float | None:
    return numbers[-1] if numbers else None


def test_scan_computes_all_measure_types(any_spark):
    trades = random_trades(1)
    measures = {
        "total": ordered.window_sum("trade_pr"),
        "highest_after": ordered.window_max("trade_pr", WindowFrame.AFTER),
        "lowest_of_all": ordered.window_min("trade_pr", WindowFrame.ALL),
        "latest": ordered.latest("trade_pr"),
        "previous": ordered.previous_non_null("trade_pr"),
    }
    groups = OrderedGroups.of(make_df(any_spark, trades), SYMBOL_DAY_KEY, VENUE_ORDER)
    scanned = groups.scan(**measures).scan(next_nb=ordered.next_value("event_seq_nb"))

    expected = []
    for index, row in enumerate(trades):
        symbol, later_trades = row["symbol"], trades[index + 1 :]
        expected.append(
            (
                row["event_seq_nb"],
                sum_or_none(get_prices(trades[: index + 1], symbol)),
                max(get_prices(later_trades, symbol), default=None),
                min(get_prices(trades, symbol)),
                last_or_none(get_prices(trades[: index + 1], symbol)),
                last_or_none(get_prices(trades[:index], symbol)),
                next(
                    (t["event_seq_nb"] for t in later_trades if t["symbol"] == symbol),
                    None,
                ),
            )
        )
    assert_same_rows(
        scanned.rows.select("event_seq_nb", *measures, "next_nb"), expected
    )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_latest_event(any_spark, strict):
    probes = random_trades(2)
    events = random_trades(3, 80)
    joined = aggregate_as_of(
        make_df(any_spark, probes),
        make_df(any_spark, events),
        SYMBOL_DAY_KEY,
        VENUE_ORDER,
        strict=strict,
        found=ordered.latest("trade_pr"),
    )

    def get_expected_price(probe: dict) -> float | None:
        cutoff = probe["event_tm"] - strict * MICROSECOND
        return last_or_none(
            get_prices([e for e in events if e["event_tm"] <= cutoff], probe["symbol"])
        )

    expected = [(probe["event_seq_nb"], get_expected_price(probe)) for probe in probes]
    assert_same_rows(joined.rows.select("event_seq_nb", "found"), expected)


@pytest.mark.parametrize(
    ("start", "end"),
    [(-HALF_HOUR, timedelta(0)), (-HALF_HOUR, -MICROSECOND), (-MINUTE, MINUTE)],
)
def test_span_aggregates_only_events_within_inclusive_bounds(any_spark, start, end):
    probes = random_trades(4)
    events = random_trades(5)
    events.append(make_trade("09:01", math.nan, symbol="HOT", number=-1))
    result_df = aggregate_over_span(
        make_df(any_spark, probes),
        make_df(any_spark, events),
        SYMBOL_DAY_KEY,
        start=start,
        end=end,
        amount=ordered.window_sum("trade_pr"),
    )

    def sum_prices(probe: dict) -> float | None:
        window_events = [
            e for e in events if start <= e["event_tm"] - probe["event_tm"] <= end
        ]
        return sum_or_none(get_prices(window_events, probe["symbol"]))

    expected = [(probe["event_seq_nb"], sum_prices(probe)) for probe in probes]
    assert_same_rows(result_df.select("event_seq_nb", "amount"), expected)


@pytest.mark.parametrize("reach", [MINUTE, 60 * MINUTE])
def test_before_and_after_windows_include_outer_bounds_and_count_ties_as_after(
    any_spark, reach
):
    probes = random_trades(9)
    events = random_trades(10)
    result_df = aggregate_before_and_after(
        make_df(any_spark, probes),
        make_df(any_spark, events),
        SYMBOL_DAY_KEY,
        reach,
        amount=ordered.window_sum("trade_pr"),
    )

    def sum_prices(probe: dict, start: timedelta, end: timedelta) -> float | None:
        window_events = [
            e for e in events if start <= e["event_tm"] - probe["event_tm"] <= end
        ]
        return sum_or_none(get_prices(window_events, probe["symbol"]))

    expected = [
        (
            row["event_seq_nb"],
            sum_prices(row, -reach, -MICROSECOND),
            sum_prices(row, timedelta(0), reach),
        )
        for row in probes
    ]
    assert_same_rows(
        result_df.select("event_seq_nb", "amount_before", "amount_after"), expected
    )


def test_skewed_symbol_with_one_timestamp_is_split_across_slices(cramped_spark):
    skewed_df = cramped_spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000).alias("symbol"),
        F.lit(0).alias("event_tm"),
        F.col("id").alias("event_seq_nb"),
    )
    groups = OrderedGroups.of(skewed_df, ["symbol"], VENUE_ORDER)
    [max_slice_rows] = (
        groups.sliced.groupBy(*groups.slice_key).count().agg(F.max("count")).first()
    )
    assert max_slice_rows < 60_000 / 32


def test_lookup_is_broadcast_only_within_size_threshold(spark, cramped_spark):
    def get_join_plan(session) -> str:
        return get_query_plan(
            session.range(100).join(broadcast_if_small(session.range(10)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(cramped_spark)


def test_group_aggregates_keep_rows_with_null_keys(spark):
    trades_df = make_df(
        spark, [make_trade("10:00", 1.0, symbol=symbol) for symbol in (None, None, "")]
    )
    counts_df = with_group_aggregates(trades_df, ["symbol"], n=F.count("*"))
    assert_same_rows(counts_df.select("symbol", "n"), [(None, 2), (None, 2), ("", 1)])


def test_deduplication_keeps_entire_latest_record_and_breaks_ties_by_greatest_values(
    spark,
):
    expected_records = [
        make_trade("10:00", None, arrived="12:00"),
        make_trade("10:00", 5.0, exchange="Y", arrived="10:30"),
        make_quote("10:00", 9.0, math.nan, arrived="10:30"),
    ]
    dropped_records = [
        make_trade("10:00", 99.0, arrived="11:00"),
        make_quote("10:00", 9.0, math.inf, arrived="10:30"),
        make_quote("10:00", None, 99.0, arrived="10:30"),
        make_trade("10:00", 1.0, symbol=None),
    ]
    latest_df = get_latest_versions(
        select_loadable_versions(make_df(spark, dropped_records + expected_records * 2))
    )
    assert_same_rows(latest_df, values(expected_records, RECORD_SCHEMA))


def test_prior_day_skips_days_without_trades(spark):
    trades = [make_trade("10:00", None, day=day) for day in (MONDAY, FRIDAY)]
    calendar = TradingCalendar.of(make_df(spark, trades, TRADE_SCHEMA))
    assert_same_rows(
        calendar.prior_days([FRIDAY, MONDAY, TUESDAY, WEDNESDAY]),
        [(MONDAY, FRIDAY), (TUESDAY, MONDAY), (WEDNESDAY, MONDAY)],
    )


def test_connected_components_resolve_long_chain(spark):
    chain = random.Random(6).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 50), (52, 51), (60, 60)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert_same_rows(
        roots_df, [*((node, 0) for node in range(1, 40)), (51, 50), (52, 50)]
    )


def make_vectors(spark, matrix: np.ndarray) -> Vectors:
    table = pa.table(
        {"key": [f"{row:02}" for row in range(len(matrix))], "vector": list(matrix)}
    )
    return Vectors(spark.createDataFrame(table), *matrix.shape)


def test_nearest_neighbors_are_exact_and_break_ties_by_smaller_key(any_spark):
    matrix = np.random.default_rng(7).integers(-2, 3, (25, 4)).astype(float)
    expected = []
    for row, scores in enumerate(matrix @ matrix.T):
        neighbors = sorted(
            (-score, neighbor)
            for neighbor, score in enumerate(scores)
            if neighbor != row
        )
        for rank, (negated_score, neighbor) in enumerate(neighbors[:3], start=1):
            expected.append(
                (f"{row:02}", f"{neighbor:02}", float(-negated_score), rank)
            )
    assert_same_rows(make_vectors(any_spark, matrix).nearest(3), expected)


def test_leading_eigenvector_matches_full_eigendecomposition(any_spark):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(30, 8)) + 3 * np.outer(
        rng.normal(1, 1, 30), rng.normal(size=8)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    eigenvalue, eigenvector_df = make_vectors(any_spark, matrix).leading_eigenvector()
    assert eigenvalue == pytest.approx(eigenvalues[-1])
    assert_same_rows(
        eigenvector_df,
        [(f"{row:02}", float(x)) for row, x in enumerate(expected)],
        1e-8,
    )
