"""Completeness and latency audits for exchange feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    FIVE_MINUTES,
    calendar_day,
    interval_start,
    micros_between,
)
from tickloom.operators.calendar import trade_dates
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.ordered import OrderedGroups, WindowFrame, count
from tickloom.operators.versions import select_loadable_versions
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import FEED_DAY_KEY, RECORD_KEY

LATENCY_PERCENTILES = (50, 95, 99)


def find_volume_shortfalls(
    records: DataFrame, min_ratio: float = 0.5, lookback_days: int = 5
) -> DataFrame:
    """Find days when an exchange's record count is below ``min_ratio`` of its trailing median.

    Every stored date after an exchange's first is checked. The median covers its last
    ``lookback_days`` days with data, so every day of an outage is reported, however long it lasts.
    """
    counts = checkpoint(
        records.groupBy(*FEED_DAY_KEY).agg(F.count("*").alias("n_records"))
    )
    all_days = F.array(*map(calendar_day, trade_dates(counts))).cast("array<date>")
    expected_days = (
        counts.groupBy("exchange")
        .agg(F.min("trade_dt").alias("first_dt"))
        .withColumn("trade_dt", F.explode(all_days))
        .where(F.col("trade_dt") >= F.col("first_dt"))
    )
    exchange_window = Window.partitionBy("exchange").orderBy("trade_dt")
    median = F.percentile("n_records", 0.5).over(
        exchange_window.rowsBetween(1 - lookback_days, 0)
    )
    prior_days_window = exchange_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline = (
        F.last("median", ignorenulls=True)
        .over(prior_days_window)
        .alias("usual_records")
    )
    return (
        expected_days.join(
            counts.withColumn("median", median), list(FEED_DAY_KEY), "left"
        )
        .select(*FEED_DAY_KEY, F.zeroifnull("n_records").alias("n_records"), baseline)
        .where(F.col("n_records") < min_ratio * F.col("usual_records"))
    )


def compute_latency_profile(events: DataFrame) -> DataFrame:
    """Compute exact first-arrival latency percentiles and count records with overnight arrivals.

    Percentiles use ranks from a scan; Spark's exact ``percentile`` buffers a whole group in memory.
    """
    versions = select_loadable_versions(events).withColumn(
        "delay", micros_between("event_tm", "arrival_tm")
    )
    is_overnight = F.col("arrival_tm").cast("date") > F.col("trade_dt")
    records = versions.groupBy(*RECORD_KEY).agg(
        F.min("delay").alias("delay"),
        F.bool_and(is_overnight).alias("is_late"),
        F.bool_or(is_overnight).alias("is_unsettled"),
    )
    order_by = ["delay", "symbol", "event_seq_nb"]
    by_delay = OrderedGroups.of(records, FEED_DAY_KEY, order_by, sized_like=versions)
    ranked = by_delay.scan(rank=count(), n_records=count(WindowFrame.ALL)).rows
    rank = F.col("rank")
    n_records = F.col("n_records")
    percentiles = (
        F.min(F.when(100 * rank >= p * n_records, F.col("delay"))).alias(f"p{p}_us")
        for p in LATENCY_PERCENTILES
    )
    return ranked.groupBy(*FEED_DAY_KEY).agg(
        F.count("*").alias("n_records"),
        *percentiles,
        F.max("delay").alias("max_us"),
        F.count_if("is_late").alias("late_records"),
        F.count_if("is_unsettled").alias("unsettled_records"),
    )


def find_feed_gaps(
    records: DataFrame, gap_threshold: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Find gaps in each exchange's feed and count other exchanges' events during each gap.

    A gap cannot fit inside one time bucket of length ``gap_threshold``, so it is detectable from
    per-bucket aggregates. Records are never sorted; only those in a gap's first and last
    buckets are checked individually.
    """
    event_times = records.select(
        *FEED_DAY_KEY,
        "event_tm",
        interval_start("event_tm", gap_threshold).alias("interval"),
    )
    activity = event_times.groupBy(*FEED_DAY_KEY, "interval").agg(
        F.min("event_tm").alias("first_tm"),
        F.max("event_tm").alias("last_tm"),
        F.count("*").alias("n"),
    )
    with_market_counts = activity.withColumns(
        {
            "market_so_far": F.sum("n").over(
                Window.partitionBy("trade_dt").orderBy("interval")
            ),
            "market_here": F.sum("n").over(Window.partitionBy("trade_dt", "interval")),
        }
    )
    feed_window = Window.partitionBy(*FEED_DAY_KEY).orderBy("interval")
    running_total = F.col("market_so_far")
    start = F.col("silent_from")
    end = F.col("silent_to")
    gaps = with_market_counts.select(
        *FEED_DAY_KEY,
        F.lag("last_tm").over(feed_window).alias("silent_from"),
        F.col("first_tm").alias("silent_to"),
        (
            running_total
            - F.col("market_here")
            - F.lag(running_total).over(feed_window)
        ).alias("in_whole_intervals"),
    ).where(end - start > F.lit(gap_threshold))

    boundary_bucket = F.explode(
        F.array(
            interval_start(start, gap_threshold), interval_start(end, gap_threshold)
        )
    )
    n_boundary_events = F.count_if(
        (F.col("event_tm") > start) & (F.col("event_tm") < end)
    )
    return (
        event_times.drop("exchange")
        .join(
            broadcast_if_small(gaps.withColumn("interval", boundary_bucket)),
            ["trade_dt", "interval"],
        )
        .groupBy(*FEED_DAY_KEY, start, end)
        .agg((F.max("in_whole_intervals") + n_boundary_events).alias("other_events"))
    )
