"""Time-based OHLC bars, consolidated across exchanges."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.daily import first_price, last_price
from tickloom.functions.clock import MINUTE, interval_start
from tickloom.functions.prices import is_valid_price
from tickloom.schemas import SYMBOL_DAY_KEY


def build_price_bars(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Build one OHLC bar per symbol and interval with at least one validly priced trade."""
    return (
        trades.where(is_valid_price())
        .groupBy(
            *SYMBOL_DAY_KEY, interval_start("event_tm", interval).alias("bar_start")
        )
        .agg(
            first_price().alias("open_pr"),
            F.max("trade_pr").alias("high_pr"),
            F.min("trade_pr").alias("low_pr"),
            last_price().alias("close_pr"),
            F.avg("trade_pr").alias("avg_pr"),
            F.count("*").alias("n_trades"),
        )
    )


def build_multi_interval_bars(
    trades: DataFrame, minutes: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Roll up one set of base bars into several intervals, so trades are read only once."""
    parent_bars = (
        F.struct(
            F.lit(bar_minutes).alias("bar_minutes"),
            interval_start("part_start", bar_minutes * MINUTE).alias("bar_start"),
        )
        for bar_minutes in minutes
    )
    return (
        build_price_bars(trades, math.gcd(*minutes) * MINUTE)
        .withColumnRenamed("bar_start", "part_start")
        .select("*", F.inline(F.array(*parent_bars)))
        .groupBy("bar_minutes", *SYMBOL_DAY_KEY, "bar_start")
        .agg(
            F.min_by("open_pr", "part_start").alias("open_pr"),
            F.max("high_pr").alias("high_pr"),
            F.min("low_pr").alias("low_pr"),
            F.max_by("close_pr", "part_start").alias("close_pr"),
            (F.sum(F.col("avg_pr") * F.col("n_trades")) / F.sum("n_trades")).alias(
                "avg_pr"
            ),
            F.sum("n_trades").alias("n_trades"),
        )
    )
