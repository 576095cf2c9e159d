"""Approximate feed statistics from sketches, computed in a single pass with bounded memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_two_sided, spread_bps
from tickloom.operators.versions import select_loadable_versions
from tickloom.schemas import FEED_DAY_KEY, RECORD_KEY
from tickloom.sources.store import DatePartitionedTable, overwrite_date_partitions

SPREAD_PERCENTILES = (50, 90, 99)

# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000

# This many counters keep a symbol's count error below 0.2% of its exchange's quotes.
_SYMBOL_COUNTERS = 2_000

# A sketch keeps the 2**14 smallest hashes (128 KB), with 0.8% standard error at higher cardinality.
_LG_NOMINAL_ENTRIES = 14


def estimate_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the median and tail spread percentiles per day and exchange, in basis points."""
    quantiles = [percentile / 100 for percentile in SPREAD_PERCENTILES]
    estimates = F.percentile_approx(spread_bps(), quantiles, _RANK_ACCURACY)
    percentile_cols = (
        estimates[index].alias(f"p{p}_bps")
        for index, p in enumerate(SPREAD_PERCENTILES)
    )
    two_sided = quotes.where(is_two_sided())
    return two_sided.groupBy(*FEED_DAY_KEY).agg(
        F.count("*").alias("n_quotes"), *percentile_cols
    )


def estimate_busiest_symbols(quotes: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Estimate which symbols account for at least ``min_share`` of an exchange's daily quotes.

    The default includes every symbol with a share of at least 2% and none below 1.5%.
    """
    k = F.lit(min(int(1 / min_share) + 1, _SYMBOL_COUNTERS))
    top_symbols = F.call_function(
        "approx_top_k", F.col("symbol"), k, F.lit(_SYMBOL_COUNTERS)
    )
    return (
        quotes.groupBy(*FEED_DAY_KEY)
        .agg(top_symbols.alias("top"), F.count("*").alias("total_quotes"))
        .select(
            *FEED_DAY_KEY, F.inline("top").alias("symbol", "est_quotes"), "total_quotes"
        )
        .where(F.col("est_quotes") >= min_share * F.col("total_quotes"))
    )


def save_record_sketches(events: DataFrame, path: str) -> DatePartitionedTable:
    """Write a sketch of the distinct records for each exchange and arrival date.

    Theta sketches depend only on the set of records, so order and duplicates have no effect.
    """
    deliveries = select_loadable_versions(events).groupBy(
        "exchange", F.col("arrival_tm").cast("date").alias("arrival_dt")
    )
    sketch = F.theta_sketch_agg(F.xxhash64(*RECORD_KEY), _LG_NOMINAL_ENTRIES)
    sketches = deliveries.agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    return overwrite_date_partitions(sketches, path, "arrival_dt")


def estimate_distinct_records(sketches: DataFrame) -> DataFrame:
    """Estimate each exchange's daily and cumulative distinct record counts from stored sketches."""
    cumulative_window = Window.partitionBy("exchange").orderBy("arrival_dt")
    merged_sketch = F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES).over(
        cumulative_window
    )
    return sketches.select(
        "exchange",
        "arrival_dt",
        "n_rows",
        F.theta_sketch_estimate("sketch").alias("day_records"),
        F.theta_sketch_estimate(merged_sketch).alias("records_to_date"),
    )
