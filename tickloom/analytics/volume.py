"""Traded volume from raw trade sizes, which some exchanges send but the event lake omits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_valid_price
from tickloom.operators.versions import TIME_FIRST_KEY, version_precedence
from tickloom.schemas import SYMBOL_DAY_KEY, VENUE_DAY_KEY
from tickloom.sources.feeds import parse_trades_with_size


def compute_volume_by_exchange(lines: DataFrame) -> DataFrame:
    """Compute each symbol's volume, VWAP and volume share per exchange and day.

    Only the accepted version of a trade is included, and only if its price is valid. Volume
    metrics are null when no trade has a size.
    """
    symbol_day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    volume = F.col("volume")
    turnover = F.col("turnover")
    symbol_volume = F.sum(volume).over(symbol_day_window)
    return (
        parse_trades_with_size(lines)
        .groupBy(*TIME_FIRST_KEY)
        .agg(F.max(version_precedence(("trade_pr", "size"))).alias("accepted"))
        .select(*VENUE_DAY_KEY, "accepted.*")
        .where(is_valid_price())
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            F.count("*").alias("n_trades"),
            F.count("size").alias("n_sized"),
            F.sum("size").alias("volume"),
            F.sum(F.col("size") * F.col("trade_pr")).alias("turnover"),
        )
        .withColumn("vwap_pr", turnover / volume)
        .withColumn("volume_share", volume / symbol_volume)
        .withColumn(
            "symbol_vwap_pr", F.sum(turnover).over(symbol_day_window) / symbol_volume
        )
        .drop("turnover")
    )
