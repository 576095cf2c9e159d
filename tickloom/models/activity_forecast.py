"""Forecast each symbol's number of trades in every half-hour of a session."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HALF_HOUR,
    SESSION_CLOSE,
    SESSION_OPEN,
    calendar_day,
    half_hour_slot,
)
from tickloom.models.classifier import report_metrics
from tickloom.operators.calendar import trade_dates
from tickloom.runtime.scratch import checkpoint

SESSION_SLOTS = range(SESSION_OPEN // HALF_HOUR, SESSION_CLOSE // HALF_HOUR)

# With this many trades expected in a slot over all training days, a symbol's own history of that
# slot has the same weight as the market's intraday profile.
_EQUAL_WEIGHT_TRADES = 200


def forecast_activity(
    trades: DataFrame, model_dir: str, day: date | None = None
) -> DataFrame:
    """Forecast ``day`` (default: the latest) from earlier days, with their mean as a baseline.

    Most symbols trade too little for their own half-hourly means to be more than noise. So the
    forecast distributes a symbol's daily trade count by the market's intraday profile, and gives
    the symbol's own means more weight the more trades there are to support them.
    """
    days = trade_dates(trades)
    day = day or max(days, default=None)
    n_training_days = max(1, sum(trade_date < day for trade_date in days))
    in_training = F.col("trade_dt") < calendar_day(day)
    slot = half_hour_slot("event_tm")
    slot_aggs = (
        F.struct(
            F.lit(slot_idx).alias("slot"),
            F.count_if((slot == slot_idx) & in_training).alias("seen"),
            F.count_if((slot == slot_idx) & ~in_training).alias("actual_trades"),
        )
        for slot_idx in SESSION_SLOTS
    )
    counts = checkpoint(
        trades.where(F.col("trade_dt") <= calendar_day(day))
        .groupBy("symbol")
        .agg(
            F.array(*slot_aggs).alias("slots"),
            F.count_if(slot.isin(*SESSION_SLOTS) & in_training).alias(
                "seen_in_session"
            ),
            F.bool_or(in_training).alias("is_known"),
        )
        .where("is_known")
        .select("symbol", "seen_in_session", F.inline("slots"))
    )

    market_counts = dict(counts.groupBy("slot").sum("seen").collect())
    shares = [
        market_counts.get(slot_idx, 0) / max(1, sum(market_counts.values()))
        for slot_idx in SESSION_SLOTS
    ]
    expected = F.col("seen_in_session") * F.get(
        F.lit(shares), F.col("slot") - SESSION_SLOTS.start
    )
    symbol_weight = expected / (expected + _EQUAL_WEIGHT_TRADES)
    smoothed_count = symbol_weight * F.col("seen") + (1 - symbol_weight) * expected
    forecast = counts.select(
        "symbol",
        "slot",
        "actual_trades",
        (F.col("seen") / n_training_days).alias("baseline_trades"),
        (smoothed_count / n_training_days).alias("predicted_trades"),
    )

    errors = forecast.agg(
        F.avg(F.abs(F.col("predicted_trades") - F.col("actual_trades"))).alias("model"),
        F.avg(F.abs(F.col("baseline_trades") - F.col("actual_trades"))).alias(
            "baseline"
        ),
    ).first()
    metrics = {
        name: {"mean_absolute_error": error} for name, error in errors.asDict().items()
    }
    report_metrics(trades.sparkSession, model_dir, metrics)
    return forecast
