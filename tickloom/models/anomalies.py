"""Compute an activity anomaly score for every symbol, exchange and half-hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HALF_HOUR, half_hour_slot, interval_start
from tickloom.functions.prices import (
    BASIS_POINTS,
    is_two_sided,
    is_valid_price,
    mid_price,
    spread_bps,
)
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import VENUE_DAY_KEY

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Lower bound on the standard deviation of a log-scaled feature. Without it, any change would have
# an infinite z-score for an illiquid symbol whose features are the same in most half-hours.
_MIN_STDDEV = 0.3


def _feature_columns() -> dict[str, Column]:
    return {
        "quoting": F.log1p("n_quotes"),
        "trading": F.log1p("n_trades"),
        "quotes_per_trade": F.log1p("n_quotes") - F.log1p("n_trades"),
        "spread": F.log1p("avg_spread_bps"),
        "price_range": F.log(F.col("range_bps") + 10),
    }


def aggregate_half_hour_activity(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute counts, mean spread, and the range of trade and mid prices per active half-hour."""
    trade_events = trades.select(
        *VENUE_DAY_KEY,
        "event_tm",
        F.lit(True).alias("is_trade"),
        F.when(is_valid_price(), F.col("trade_pr")).alias("price"),
    )
    quote_events = quotes.select(
        *VENUE_DAY_KEY,
        "event_tm",
        F.lit(False).alias("is_trade"),
        F.when(is_two_sided(), mid_price()).alias("price"),
        F.when(is_two_sided(), spread_bps()).alias("spread_bps"),
    )
    return (
        trade_events.unionByName(quote_events, allowMissingColumns=True)
        .groupBy(
            *VENUE_DAY_KEY, interval_start("event_tm", HALF_HOUR).alias("period_start")
        )
        .agg(
            F.count_if(~F.col("is_trade")).alias("n_quotes"),
            F.count_if("is_trade").alias("n_trades"),
            F.avg("spread_bps").alias("avg_spread_bps"),
            (BASIS_POINTS * (F.log(F.max("price")) - F.log(F.min("price")))).alias(
                "range_bps"
            ),
        )
    )


def score_anomalies(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return half-hourly activity with a robust z-score per feature and their root mean square.

    A feature is compared with its median for that symbol and exchange, after adjusting for the time
    of day, so a busy open is not an anomaly. Medians keep the anomalies themselves from skewing the
    baseline. An ``anomaly_score`` near 1 is typical; ``top_feature`` names the feature with the
    largest absolute z-score.
    """
    activity = aggregate_half_hour_activity(trades, quotes)
    features = _feature_columns()
    # Each window partition has at most one row per half-hour, regardless of event volume.
    listing_window = Window.partitionBy("symbol", "exchange")
    centered = checkpoint(
        activity.withColumns(
            {
                name: value - F.median(value).over(listing_window)
                for name, value in features.items()
            }
        ).withColumn("slot", half_hour_slot("period_start"))
    )
    medians = (F.percentile_approx(name, 0.5).alias(name) for name in features)
    # At most 48 rows, one per slot, so this is safe to broadcast.
    slot_medians = centered.groupBy("slot").agg(F.struct(*medians).alias("usual"))
    residuals = centered.join(F.broadcast(slot_medians), "slot").withColumns(
        {name: F.col(name) - F.col("usual")[name] for name in features}
    )

    def z_score(name: str) -> Column:
        robust_stddev = _MAD_TO_STDDEV * F.median(F.abs(name)).over(listing_window)
        return F.zeroifnull(F.col(name) / F.greatest(robust_stddev, F.lit(_MIN_STDDEV)))

    scored = residuals.select(
        *activity.columns, *(z_score(n).alias(f"{n}_z") for n in features)
    )
    abs_z_scores = {name: F.abs(f"{name}_z") for name in features}
    top_feature = F.greatest(
        *(F.struct(z, F.lit(name).alias("name")) for name, z in abs_z_scores.items())
    )
    return scored.withColumns(
        {
            "anomaly_score": F.sqrt(
                sum(z * z for z in abs_z_scores.values()) / len(abs_z_scores)
            ),
            "top_feature": top_feature["name"],
        }
    )
