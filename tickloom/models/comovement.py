"""Return comovement of symbols: nearest peers, peer groups, and the first principal component."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import MIN_RETURNS, PERIOD_KEY, compute_mid_returns
from tickloom.functions.clock import HALF_HOUR
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import with_group_aggregates
from tickloom.operators.vectors import Vectors
from tickloom.runtime.scratch import checkpoint


def return_series(quotes: DataFrame, period: timedelta = HALF_HOUR) -> Vectors:
    """Build a centered, unit-norm return vector per symbol, so that dot products are correlations.

    A series has one entry for each period in which any symbol has a return, 0 where it has none, so
    its length depends on the calendar, not on quote volume. Series that are constant or have too
    few returns are dropped.
    """
    returns = checkpoint(compute_mid_returns(quotes, period))
    periods = returns.select(*PERIOD_KEY).distinct().toArrow().sort_by("period_start")
    n_periods = len(periods)
    indexed_periods = quotes.sparkSession.createDataFrame(
        periods.append_column("index", pa.array(range(n_periods), pa.int32())),
        "trade_dt date, period_start timestamp_ntz, index int",
    )

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol, entries in zip(batch["symbol"], batch["entries"], strict=True):
                indexes, values = entries.values.flatten()
                series = np.zeros(n_periods)
                series[indexes.to_numpy()] = values.to_numpy()
                if series.min() < series.max():
                    series -= series.mean()
                    unit_vector = series / np.linalg.norm(series)
                    yield pa.record_batch({"key": [symbol], "vector": [unit_vector]})

    vectors = checkpoint(
        returns.join(indexed_periods, list(PERIOD_KEY))
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("index", "log_return")).alias("entries"))
        .where(F.size("entries") >= MIN_RETURNS)
        .mapInArrow(standardize, "key string, vector array<double>")
    )
    return Vectors(vectors, vectors.count(), n_periods)


def find_nearest_peers(series: Vectors, n_peers: int = 5) -> DataFrame:
    """For each symbol, find the ``n_peers`` others with the most correlated returns."""
    return series.nearest(n_peers).select(
        F.col("key").alias("symbol"),
        F.col("rank").alias("peer_rank"),
        F.col("peer").alias("peer_symbol"),
        F.col("score").alias("correlation"),
    )


def find_peer_groups(series: Vectors, n_peers: int = 3) -> DataFrame:
    """Group symbols by the connected components of their mutual nearest-neighbor graph."""
    edges = checkpoint(
        series.nearest(n_peers)
        .groupBy(
            F.least("key", "peer").alias("one"),
            F.greatest("key", "peer").alias("other"),
        )
        .count()
        .where(F.col("count") == 2)
        .drop("count")
    )
    components = find_connected_components(edges).withColumnRenamed("node", "symbol")
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("symbol"), F.lit(1).alias("link")
    )
    members = (
        series.rows.select(F.col("key").alias("symbol"))
        .unionByName(components, allowMissingColumns=True)
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.coalesce(F.min("root"), "symbol").alias("group_symbol"),
            F.count("link").alias("n_links"),
        )
    )
    with_group_size = with_group_aggregates(
        members, ["group_symbol"], group_size=F.count("*")
    )
    return with_group_size.select("symbol", "group_symbol", "group_size", "n_links")


def compute_factor_loadings(series: Vectors) -> DataFrame:
    """Compute the first principal component's loading per symbol and explained variance ratio."""
    eigenvalue, loadings = series.leading_eigenvector()
    explained_share = eigenvalue / max(series.count, 1)
    return loadings.toDF("symbol", "loading").withColumn(
        "explained_share", F.lit(explained_share)
    )
