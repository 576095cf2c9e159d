"""Validity checks and derived metrics for prices and quotes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

BASIS_POINTS = 10_000

# Computed prices and ratios within this tolerance count as equal, to ignore floating-point error.
TOLERANCE = 1e-9


def is_finite(price: ColumnOrName) -> Column:
    """Check that a price is not infinite or NaN (above infinity in Spark). Propagates nulls."""
    return F.abs(price) < math.inf


def is_valid_price(price: ColumnOrName = "trade_pr") -> Column:
    """Check that a price is finite and positive. Propagates nulls."""
    return (as_column(price) > 0) & (as_column(price) < math.inf)


def is_two_sided() -> Column:
    """Check that a quote has valid bid and ask prices and is not crossed."""
    return is_valid_price("bid_pr") & is_valid_price("ask_pr") & (spread() >= 0)


def is_firm() -> Column:
    """Check that a quote is two-sided and has positive bid and ask sizes."""
    return is_two_sided() & (F.col("bid_size") > 0) & (F.col("ask_size") > 0)


def mid_price() -> Column:
    return (F.col("bid_pr") + F.col("ask_pr")) / 2


def spread() -> Column:
    return F.col("ask_pr") - F.col("bid_pr")


def spread_bps() -> Column:
    """Return the spread of a two-sided quote in basis points of its mid price."""
    return BASIS_POINTS * spread() / mid_price()


def relative_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    return as_column(price) / as_column(base) - 1


def thresholded_sign(value: Column, threshold: float = TOLERANCE) -> Column:
    """Return 1 above ``threshold``, -1 below ``-threshold``, and null otherwise."""
    return F.when(value > threshold, 1).when(value < -threshold, -1)


def thresholded_direction(value: Column, threshold: float) -> Column:
    """Return ``up`` above ``threshold``, ``down`` below ``-threshold``, and null otherwise."""
    return F.when(value > threshold, "up").when(value < -threshold, "down")
