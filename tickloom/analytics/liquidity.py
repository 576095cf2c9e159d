"""Liquidity and order flow metrics derived from each exchange's quote updates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import FIVE_MINUTES, interval_start, micros_between
from tickloom.functions.prices import is_firm, spread, spread_bps
from tickloom.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    count,
    next_value,
    window_max,
    previous_non_null,
    scan,
)
from tickloom.schemas import (
    IDENTITY_COLUMNS,
    QUOTE_VALUE_COLUMNS,
    SYMBOL_DAY_KEY,
    TAPE_ORDER,
    VENUE_DAY_KEY,
    VENUE_ORDER,
)


def compute_time_weighted_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted spread and depth of firm quotes per symbol, exchange and day."""
    duration_us = F.when(is_firm(), micros_between("event_tm", "next_tm"))
    weight = F.col("stood_us")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(F.when(weight > 0, weight * value)), F.sum(weight))

    return (
        scan(quotes, VENUE_DAY_KEY, VENUE_ORDER, next_tm=next_value("event_tm"))
        .withColumn("stood_us", F.coalesce(duration_us, F.lit(0)))
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            F.sum(weight).alias("sound_us"),
            weighted_mean(spread()).alias("avg_spread"),
            weighted_mean(spread_bps()).alias("avg_spread_bps"),
            weighted_mean(F.col("bid_size").cast("double") + F.col("ask_size")).alias(
                "avg_depth"
            ),
        )
    )


def find_stale_quotes(
    quotes: DataFrame, stale_after: timedelta = FIVE_MINUTES, min_other_quotes: int = 50
) -> DataFrame:
    """Find quotes that were not updated while other exchanges kept quoting the symbol.

    The consolidated book never expires a quote, so stale quotes can leave it locked or crossed. An
    exchange's last quote of the day is active until the symbol's last quote, and has a null
    ``replaced_tm``.
    """
    numbered = scan(
        quotes,
        SYMBOL_DAY_KEY,
        TAPE_ORDER,
        quote_nb=count(),
        last_nb=count(WindowFrame.ALL),
        last_tm=window_max("event_tm", WindowFrame.ALL),
    )
    venue_groups = OrderedGroups.of(
        numbered, VENUE_DAY_KEY, VENUE_ORDER, sized_like=quotes
    )
    n_other_quotes = F.coalesce(F.col("next_nb") - 1, "last_nb") - F.col("quote_nb")
    return (
        venue_groups.scan(
            replaced_tm=next_value("event_tm"), next_nb=next_value("quote_nb")
        )
        .rows.withColumn("other_quotes", n_other_quotes)
        .where(
            F.coalesce("replaced_tm", "last_tm") - F.col("event_tm")
            > F.lit(stale_after)
        )
        .where(F.col("other_quotes") >= min_other_quotes)
        .select(*IDENTITY_COLUMNS, "bid_pr", "ask_pr", "replaced_tm", "other_quotes")
    )


def compute_order_flow_imbalance(
    quotes: DataFrame, interval: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute net shares added to the bid minus those added to the ask, per symbol and interval.

    This is the order flow imbalance of Cont, Kukanov and Stoikov (2014), over firm quotes.
    """

    def net_order_flow(side: str, direction: int) -> Column:
        improvement = direction * (F.col(f"{side}_pr") - F.col(f"old_{side}_pr"))
        added = F.when(improvement >= 0, F.col(f"{side}_size")).otherwise(0)
        removed = F.when(improvement <= 0, F.col(f"old_{side}_size")).otherwise(0)
        return added.cast("long") - removed

    prev_values = {
        f"old_{name}": previous_non_null(name) for name in QUOTE_VALUE_COLUMNS
    }
    return (
        scan(quotes.where(is_firm()), VENUE_DAY_KEY, VENUE_ORDER, **prev_values)
        .where(F.col("old_bid_pr").isNotNull())
        .groupBy(
            *SYMBOL_DAY_KEY,
            interval_start("event_tm", interval).alias("interval_start"),
        )
        .agg(
            F.count("*").alias("n_updates"),
            F.sum(
                net_order_flow("bid", direction=1) - net_order_flow("ask", direction=-1)
            ).alias("imbalance"),
        )
    )
