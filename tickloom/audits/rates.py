"""Peak message rates of the exchange feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MINUTE,
    SECOND,
    from_micros,
    duration_to_micros,
    to_micros,
)
from tickloom.operators.joins import broadcast_if_small
from tickloom.schemas import FEED_DAY_KEY

RATE_WINDOWS = {"second": SECOND, "minute": MINUTE}

_SECOND_US = duration_to_micros(SECOND)


def compute_peak_rates(records: DataFrame) -> DataFrame:
    """Compute each exchange's daily peak rates per sliding second and minute, and when first hit.

    Per-second counts identify the few seconds in which a peak window can end. Within those, a
    record increments the count at its timestamp and decrements it one window length later, so the
    counts are running sums over at most a million distinct microseconds.
    """
    event_times = records.select(*FEED_DAY_KEY, to_micros("event_tm").alias("time"))
    event_times = event_times.withColumn(
        "second", F.col("time") - F.pmod("time", F.lit(_SECOND_US))
    )
    counts = event_times.groupBy(*FEED_DAY_KEY, "second").agg(F.count("*").alias("n"))
    candidate_key = [*FEED_DAY_KEY, "n_events", "span", "last_second", "load_before"]
    cumulative_window = Window.partitionBy(*candidate_key).orderBy("moment")
    sliding_counts = (
        event_times.join(
            broadcast_if_small(_find_peak_candidate_seconds(counts)),
            [*FEED_DAY_KEY, "second"],
        )
        .groupBy(*candidate_key, (F.col("time") + F.col("shift")).alias("moment"))
        .agg(F.sum(F.when(F.col("shift") == 0, 1).otherwise(-1)).alias("step"))
        .withColumn(
            "load", F.col("load_before") + F.sum("step").over(cumulative_window)
        )
    )
    peak_sort_key = F.struct("load", (-F.col("moment")).alias("earliness"))
    peak_aggs = []
    for name in RATE_WINDOWS:
        peak = F.max(F.when(F.col("span") == name, peak_sort_key))
        peak_aggs.append(peak["load"].alias(f"peak_{name}_events"))
        peak_aggs.append(from_micros(-peak["earliness"]).alias(f"peak_{name}_tm"))
    return sliding_counts.groupBy(*FEED_DAY_KEY, "n_events").agg(*peak_aggs)


def _find_peak_candidate_seconds(counts: DataFrame) -> DataFrame:
    """Return the seconds entering and leaving the window for each candidate ``last_second``.

    ``load_before`` is the window's event count at the start of ``last_second``. ``shift`` is the
    offset from the timestamp of each record in ``second`` to the time it changes that count.
    """
    feed_window = Window.partitionBy(*FEED_DAY_KEY)

    def cumulative_count(offset_us: int) -> Column:
        frame = feed_window.orderBy("second").rangeBetween(
            Window.unboundedPreceding, offset_us
        )
        return F.zeroifnull(F.sum("n").over(frame))

    window_structs = []
    for name, duration in RATE_WINDOWS.items():
        lower_bound = cumulative_count(0) - cumulative_count(
            -duration_to_micros(duration)
        )
        upper_bound = cumulative_count(0) - cumulative_count(
            -duration_to_micros(duration) - _SECOND_US
        )
        window_structs.append(
            F.struct(
                F.lit(name).alias("span"),
                F.lit([0, duration_to_micros(duration)]).alias("shifts"),
                (upper_bound - F.col("n")).alias("load_before"),
                (upper_bound >= F.max(lower_bound).over(feed_window)).alias("can_peak"),
            )
        )
    return (
        counts.withColumns(
            {
                "spans": F.array(*window_structs),
                "n_events": F.sum("n").over(feed_window),
            }
        )
        .select(
            *FEED_DAY_KEY,
            "n_events",
            F.col("second").alias("last_second"),
            F.inline("spans"),
        )
        .where("can_peak")
        .withColumn("shift", F.explode("shifts"))
        .withColumn("second", F.col("last_second") - F.col("shift"))
        .drop("shifts", "can_peak")
    )
