"""Daily price statistics made robust to bad ticks by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import is_valid_price
from tickloom.operators.joins import join_null_safe, union_by_name
from tickloom.runtime.scratch import working_tables, written
from tickloom.schemas import SYMBOL_DAY_KEY

# Added to the clipping threshold so floating-point error cannot flag identical prices as outliers.
_TOLERANCE = 1e-6


def sigma_clip_prices(trades_df: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute sigma-clipped price statistics per symbol and day.

    Prices more than ``n_sigma`` standard deviations from the mean are dropped until convergence.
    Trades are read once into a histogram of distinct prices. Each iteration aggregates the remaining
    prices of the unconverged groups, so no group has to fit in a single task.
    """
    key_cols = list(SYMBOL_DAY_KEY)
    price = F.col("trade_pr")
    weight = F.col("count")
    mean = F.col("mean_pr")
    threshold = n_sigma * F.col("deviation") + _TOLERANCE
    max_distance = F.greatest(mean - F.col("low_pr"), F.col("high_pr") - mean)
    has_outlier = ~F.isnan(threshold) & (max_distance > threshold)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    with working_tables(trades_df.sparkSession) as materialize:
        histogram_df = materialize(
            trades_df.where(is_valid_price()).groupBy(*key_cols, price).count()
        )
        iteration_summaries = []
        while not iteration_summaries or not histogram_df.isEmpty():
            means_df = histogram_df.groupBy(*key_cols).agg(
                weighted_mean(price).alias("mean_pr")
            )
            summary_df = materialize(
                join_null_safe(histogram_df, means_df, key_cols)
                .groupBy(*key_cols, mean)
                .agg(
                    F.sum(weight).alias("n_kept"),
                    F.min(price).alias("low_pr"),
                    F.max(price).alias("high_pr"),
                    F.sqrt(weighted_mean((price - mean) ** 2)).alias("deviation"),
                )
            )
            iteration_summaries.append(
                summary_df.withColumn("n_rounds", F.lit(len(iteration_summaries)))
            )
            unconverged_df = histogram_df.join(summary_df.where(has_outlier), key_cols)
            inliers_df = unconverged_df.where(F.abs(price - mean) <= threshold)
            histogram_df = materialize(inliers_df.select(*histogram_df.columns))

        final_stats = F.max_by(
            F.struct("n_kept", "n_rounds", mean, "low_pr", "high_pr"), "n_rounds"
        )
        grouped_summaries = union_by_name(iteration_summaries).groupBy(*key_cols)
        result_df = grouped_summaries.agg(
            F.max("n_kept").alias("n_trades"), final_stats.alias("last")
        )
        return written(result_df.select(*key_cols, "n_trades", "last.*"))
