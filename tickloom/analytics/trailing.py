"""Rolling trade statistics per symbol across all exchanges. Invalid prices are excluded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    FIVE_MINUTES,
    HALF_HOUR,
    MICROSECOND,
    duration_to_micros,
    micros_between,
    timestamp_at_offset,
)
from tickloom.functions.prices import (
    TOLERANCE,
    thresholded_direction,
    is_valid_price,
    relative_change,
)
from tickloom.operators.asof import aggregate_as_of, aggregate_over_span
from tickloom.operators.ordered import (
    OrderedGroups,
    count,
    window_max,
    window_min,
    previous_non_null,
    window_sum,
)
from tickloom.schemas import IDENTITY_COLUMNS, SYMBOL_DAY_KEY, VENUE_ORDER

# Decay weights are relative to the midpoint of an epoch this many half-lives long, which keeps
# them within the range of a double. A trade is also included in the next epoch if that starts
# within _LOOKBACK_HALF_LIVES; beyond that, its weight is far below double precision.
_HALF_LIVES_PER_EPOCH = 512
_LOOKBACK_HALF_LIVES = 256


def _filter_valid_trades(trades: DataFrame) -> DataFrame:
    return trades.where(is_valid_price()).select(*IDENTITY_COLUMNS, "trade_pr")


def _leading_bits(value: Column) -> Column:
    """Round ``value`` to 24 significant bits (Veltkamp splitting) so that sums are exact."""
    scaled = value * float(2**29 + 1)
    return scaled - (scaled - value)


def compute_price_bands(
    trades: DataFrame, lookback: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute the rolling count, low, high and sample standard deviation of prices at each trade.

    The variance is a small difference of two large sums. To avoid catastrophic cancellation over
    millions of nearly equal prices, each sum is split into an exact part and a small remainder.
    """
    valid_trades = _filter_valid_trades(trades)
    price = F.col("trade_pr")
    n = F.col("n_trades")
    sums = {}
    for name, value in {"sum": price, "squares": price * price}.items():
        sums[name] = window_sum(_leading_bits(value))
        sums[f"{name}_rest"] = window_sum(value - _leading_bits(value))
    bands = aggregate_over_span(
        valid_trades,
        valid_trades,
        SYMBOL_DAY_KEY,
        start=-lookback,
        n_trades=count(),
        low_pr=window_min(price),
        high_pr=window_max(price),
        **sums,
    )
    price_sum = F.col("sum") + F.col("sum_rest")
    sum_squares = F.col("squares") + F.col("squares_rest")
    variance = F.greatest(sum_squares - price_sum * price_sum / n, F.lit(0.0)) / (n - 1)
    stddev = F.least(F.sqrt(variance), F.col("high_pr") - F.col("low_pr"))
    return bands.withColumn("stddev_pr", F.when(n > 1, stddev)).drop(*sums)


def _with_average(
    probes: DataFrame,
    trades: DataFrame,
    output_col: str,
    start: timedelta,
    end: timedelta = timedelta(0),
) -> DataFrame:
    """Add the mean price (``output_col``) and trade count (``n``) over each probe row's window."""
    sums = aggregate_over_span(
        probes,
        trades,
        SYMBOL_DAY_KEY,
        start=start,
        end=end,
        n=count(),
        amount=window_sum("trade_pr"),
    )
    return sums.withColumn(output_col, F.col("amount") / F.col("n")).drop("amount")


def find_average_crossovers(
    trades: DataFrame,
    fast_window: timedelta = FIVE_MINUTES,
    slow_window: timedelta = HALF_HOUR,
    threshold: float = 1e-6,
) -> DataFrame:
    """Find the times at which the fast moving average crosses the slow moving average.

    Times at which their relative difference is within ``threshold`` are ignored.
    """
    valid_trades = _filter_valid_trades(trades)
    with_fast_avg = _with_average(
        valid_trades, valid_trades, "fast_avg_pr", -fast_window
    ).drop("n")
    with_averages = _with_average(
        with_fast_avg, valid_trades, "slow_avg_pr", -slow_window
    )
    direction = thresholded_direction(
        relative_change("fast_avg_pr", "slow_avg_pr"), threshold
    )
    signals = with_averages.withColumn("direction", direction).dropna(
        subset="direction"
    )
    signals = signals.select(
        *SYMBOL_DAY_KEY, *VENUE_ORDER, "direction", "fast_avg_pr", "slow_avg_pr"
    )
    # Trades with the same timestamp share a direction, so only the first can be a crossover.
    symbol_days = OrderedGroups.of(
        signals, SYMBOL_DAY_KEY, VENUE_ORDER, sized_like=valid_trades
    )
    return (
        symbol_days.scan(earlier=previous_non_null("direction"))
        .rows.where(F.col("direction") != F.col("earlier"))
        .drop("event_seq_nb", "earlier")
    )


def find_off_market_trades(
    trades: DataFrame,
    max_deviation: float = 0.05,
    lookback: timedelta = HALF_HOUR,
    min_trades: int = 3,
) -> DataFrame:
    """Find trades priced over ``max_deviation`` from the mean of prior trades in ``lookback``."""
    valid_trades = _filter_valid_trades(trades)
    return (
        _with_average(
            valid_trades, valid_trades, "reference_pr", -lookback, -MICROSECOND
        )
        .where(F.col("n") >= min_trades)
        .withColumnRenamed("n", "n_reference")
        .withColumn("deviation", relative_change("trade_pr", "reference_pr"))
        .where(F.abs("deviation") > max_deviation + TOLERANCE)
    )


def compute_decayed_average(
    trades: DataFrame, half_life: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute the intraday exponentially weighted mean price at each trade, given ``half_life``.

    The decay to the current time cancels out of the mean, so each trade gets a fixed weight that
    increases with its timestamp, and the mean is a ratio of two running sums.
    """
    elapsed = micros_between(
        timestamp_at_offset("trade_dt"), "event_tm"
    ) / duration_to_micros(half_life)
    valid_trades = _filter_valid_trades(trades).withColumn("half_lives", elapsed)
    half_lives = F.col("half_lives")

    def get_epoch(time: Column) -> Column:
        return F.floor(time / _HALF_LIVES_PER_EPOCH + 0.5)

    covered_epochs = F.explode(
        F.sequence(get_epoch(half_lives), get_epoch(half_lives + _LOOKBACK_HALF_LIVES))
    )
    weight = F.pow(F.lit(2.0), half_lives - F.col("era") * _HALF_LIVES_PER_EPOCH)
    sums = aggregate_as_of(
        valid_trades.withColumn("era", get_epoch(half_lives)),
        valid_trades.withColumn("era", covered_epochs),
        [*SYMBOL_DAY_KEY, "era"],
        VENUE_ORDER,
        amount=window_sum(weight * F.col("trade_pr")),
        weight=window_sum(weight),
    )
    average = F.col("amount") / F.col("weight")
    return sums.rows.select(
        *IDENTITY_COLUMNS, "trade_pr", average.alias("decayed_avg_pr")
    )
