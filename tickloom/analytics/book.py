"""Consolidated book analytics: each exchange's prevailing quote and the best bid and offer.

A quote fully replaces the exchange's previous quote and applies until replaced or the day ends. A
side is active if it has a valid price and a positive size, so a null or zero side withdraws the
previous one.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between
from tickloom.functions.prices import is_valid_price
from tickloom.operators.joins import union_by_name
from tickloom.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    count,
    next_value,
    scan,
    window_sum,
)
from tickloom.schemas import (
    IDENTITY_COLUMNS,
    SYMBOL_DAY_KEY,
    VENUE_DAY_KEY,
    VENUE_ORDER,
)

SIDES = ("bid", "ask")

_BLOCK_ROWS = 16


def compute_best_bid_offer(quotes_df: DataFrame) -> DataFrame:
    """Compute the best bid and offer at each timestamp, summing sizes across exchanges at that price."""
    bbo_cols = []
    for side in SIDES:
        total_size = F.aggregate(
            _filter_best_quotes(side)[f"{side}_size"],
            F.lit(0).cast("long"),
            operator.add,
        )
        bbo_cols += [
            F.col(f"best_{side}_pr"),
            F.nullifzero(total_size).alias(f"best_{side}_size"),
        ]
    return _build_book_snapshots(quotes_df).select(
        *SYMBOL_DAY_KEY, "event_tm", *bbo_cols
    )


def find_locked_or_crossed_periods(quotes_df: DataFrame) -> DataFrame:
    """Find contiguous periods in which the best bid equals or exceeds the best ask."""
    overlap = F.col("overlap")
    snapshots_df = _build_book_snapshots(quotes_df).withColumn(
        "overlap", F.col("best_bid_pr") - F.col("best_ask_pr")
    )
    snapshots_df = snapshots_df.select(*SYMBOL_DAY_KEY, "event_tm", "next_tm", overlap)
    day_groups = OrderedGroups.of(
        snapshots_df, SYMBOL_DAY_KEY, ["event_tm"], sized_like=quotes_df
    )
    # Gaps and islands: snapshots in one period share the same running count of normal snapshots.
    with_run_ids = day_groups.scan(run=window_sum(F.when(overlap >= 0, 0).otherwise(1)))
    return (
        with_run_ids.rows.where(overlap >= 0)
        .groupBy(*SYMBOL_DAY_KEY, "run")
        .agg(
            F.min("event_tm").alias("start_tm"),
            F.max_by("next_tm", "event_tm").alias("end_tm"),
            F.count("*").alias("n_moments"),
            F.max(overlap).alias("max_overlap"),
        )
        .drop("run")
    )


def compute_time_at_best(quotes_df: DataFrame) -> DataFrame:
    """Compute the microseconds each exchange spent at the best bid and best ask, including ties."""
    duration_us = micros_between("event_tm", "next_tm")

    def get_time_at_best(quote: Column) -> Column:
        side_durations = (
            F.when(_is_best(quote, side), duration_us).alias(side) for side in SIDES
        )
        return F.struct(quote["exchange"].alias("exchange"), *side_durations)

    durations_df = _build_book_snapshots(quotes_df).select(
        *SYMBOL_DAY_KEY, F.inline(F.transform("book", get_time_at_best))
    )
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    span_us = micros_between(
        F.min("first_tm").over(day_window), F.max("last_tm").over(day_window)
    )
    return (
        union_by_name(
            [
                durations_df.dropna("all", subset=SIDES),
                quotes_df.select(*VENUE_DAY_KEY, "event_tm"),
            ]
        )
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            *(F.zeroifnull(F.sum(side)).alias(f"best_{side}_us") for side in SIDES),
            F.min("event_tm").alias("first_tm"),
            F.max("event_tm").alias("last_tm"),
        )
        .withColumn("span_us", span_us)
        .drop("first_tm", "last_tm")
    )


def find_trade_throughs(trades_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Find trades priced worse than another exchange's quote just before the trade, one row per side."""
    valid_trades_df = trades_df.where(is_valid_price()).select(
        *IDENTITY_COLUMNS, "trade_pr"
    )
    events_df = union_by_name(
        [
            valid_trades_df.withColumn("is_quote", F.lit(False)),
            _nullify_inactive_sides(quotes_df),
        ]
    )
    trades_with_book_df = _with_book(
        events_df, ~F.col("is_quote"), ["exchange", *VENUE_ORDER, "trade_pr"]
    )
    away_quotes = F.filter("book", lambda quote: quote["exchange"] != F.col("exchange"))

    def get_best_away_quote(side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            "trade_pr",
            F.col(f"best_{side}_pr").alias("better_pr"),
            F.array_min(_filter_best_quotes(side)["exchange"]).alias("better_exchange"),
        )

    trade_price = F.col("trade_pr")
    best_away_price = F.col("better_pr")
    return (
        _with_best_prices(trades_with_book_df.withColumn("book", away_quotes))
        .select(*IDENTITY_COLUMNS, F.inline(F.array(*map(get_best_away_quote, SIDES))))
        .where(
            F.when(F.col("side") == "ask", trade_price > best_away_price).otherwise(
                trade_price < best_away_price
            )
        )
    )


def _nullify_inactive_sides(quotes_df: DataFrame) -> DataFrame:
    """Set the price to null on each inactive side of a quote."""
    side_cols = []
    for side in SIDES:
        price = F.col(f"{side}_pr")
        size = F.col(f"{side}_size")
        side_cols += [
            F.when(is_valid_price(price) & (size > 0), price).alias(f"{side}_pr"),
            size,
        ]
    return quotes_df.select(
        *IDENTITY_COLUMNS, *side_cols, F.lit(True).alias("is_quote")
    )


def _build_book_snapshots(quotes_df: DataFrame) -> DataFrame:
    """Return the book after the last quote at each distinct timestamp, along with the next timestamp."""
    is_last_at_timestamp = ~F.col("next_tm").eqNullSafe(F.col("event_tm"))
    return _with_best_prices(
        _with_book(
            _nullify_inactive_sides(quotes_df),
            is_last_at_timestamp,
            ["event_tm", "next_tm"],
        )
    )


def _with_book(
    events_df: DataFrame, condition: Column, output_cols: list[str]
) -> DataFrame:
    """Return ``output_cols`` for rows matching ``condition``, with the prevailing quotes as ``book``.

    Each symbol-day is split into small blocks, and each quote is replicated to the blocks in which
    it is active. Per-row cost therefore scales with the exchanges quoting that symbol on that day.
    """
    numbered_df = scan(
        events_df,
        SYMBOL_DAY_KEY,
        ["event_tm", "is_quote", "event_seq_nb", "exchange"],
        place=count(),
        n_places=count(WindowFrame.ALL),
        next_tm=next_value("event_tm"),
    )
    venue_groups = OrderedGroups.of(
        numbered_df, [*VENUE_DAY_KEY, "is_quote"], VENUE_ORDER, sized_like=events_df
    )
    is_active = F.coalesce("bid_pr", "ask_pr").isNotNull()
    last_active_row = F.when(is_active, F.coalesce(F.col("successor") - 1, "n_places"))
    first_block = F.floor(F.col("place") / _BLOCK_ROWS)
    last_block = F.floor(F.coalesce("until", "place") / _BLOCK_ROWS)
    quote_struct = F.struct(
        "place", "until", "exchange", "bid_pr", "bid_size", "ask_pr", "ask_size"
    )
    lookup_row = F.when(
        condition & (F.col("block") == first_block), F.struct("place", *output_cols)
    )

    def attach_book(row: Column) -> Column:
        book = F.filter(
            "offers", lambda quote: row.place.between(quote.place, quote.until)
        )
        return F.struct(
            *(row[name].alias(name) for name in output_cols), book.alias("book")
        )

    return (
        venue_groups.scan(successor=next_value("place"))
        .rows.withColumn("until", last_active_row)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy(*SYMBOL_DAY_KEY, "block")
        .agg(
            F.collect_list(F.when(is_active, quote_struct)).alias("offers"),
            F.collect_list(lookup_row).alias("questions"),
        )
        .select(*SYMBOL_DAY_KEY, F.inline(F.transform("questions", attach_book)))
    )


def _with_best_prices(df: DataFrame) -> DataFrame:
    best_price_cols = {
        "best_bid_pr": F.array_max("book.bid_pr"),
        "best_ask_pr": F.array_min("book.ask_pr"),
    }
    return df.withColumns(best_price_cols)


def _is_best(quote: Column, side: str) -> Column:
    return quote[f"{side}_pr"] == F.col(f"best_{side}_pr")


def _filter_best_quotes(side: str) -> Column:
    return F.filter("book", lambda quote: _is_best(quote, side))
