"""Tick-to-tick log returns per symbol, distinguishing bad ticks from real price jumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import thresholded_sign
from tickloom.operators.ordered import OrderedGroups, next_value, previous_non_null
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER


def with_tick_returns(
    ticks: DataFrame, price: Column, max_spike: float
) -> OrderedGroups:
    """Add ``is_bad_tick`` and, for valid ticks, ``step``: the log return since the last valid tick.

    A tick is bad if its log price is more than ``max_spike`` above both adjacent ticks, or below
    both. A move that the next tick does not reverse counts in full, regardless of size.
    """
    log_price = F.col("level")
    spike_signs = [
        thresholded_sign(log_price - F.col(name), max_spike)
        for name in ("before", "after")
    ]
    valid_log_price = F.when(~F.col("is_bad_tick"), log_price)
    return (
        OrderedGroups.of(
            ticks.withColumn("level", F.log(price)), SYMBOL_DAY_KEY, TAPE_ORDER
        )
        .scan(before=previous_non_null(log_price), after=next_value(log_price))
        .with_columns(
            is_bad_tick=F.coalesce(spike_signs[0] == spike_signs[1], F.lit(False))
        )
        .scan(last_good=previous_non_null(valid_log_price))
        .with_columns(step=valid_log_price - F.col("last_good"))
    )
