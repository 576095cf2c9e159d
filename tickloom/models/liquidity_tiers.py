"""Cluster symbols into liquidity tiers by quote count and average spread."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.prices import is_two_sided, spread, spread_bps
from tickloom.operators.ordered import WindowFrame, count, scan
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.scratch import checkpoint

MIN_QUOTES = 10

# A symbol's features are the standardized logarithms of these columns.
_AXES = {"x": "n_quotes", "y": "avg_spread_bps"}

# Clustering ends when no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.002

Point = tuple[float, float]


@dataclass(frozen=True)
class TierModel:
    """The mean and scale factor of each axis, and the centroid of each tier, most quoted first."""

    scaling: dict[str, Point]
    centres: list[Point]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``tier`` with the nearest centroid; also works for symbols unseen in training."""
        tier = _nearest_centroid(self.centres)["index"] + 1
        return _with_scaled_features(profiles, self.scaling).select(
            *profiles.columns, tier.alias("tier")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        text = json.dumps(asdict(self))
        HadoopFileSystem(spark, model_dir).write_text(f"{model_dir}/tiers.json", text)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TierModel:
        return cls(
            **json.loads(
                HadoopFileSystem(spark, model_dir).read_text(f"{model_dir}/tiers.json")
            )
        )


def build_liquidity_profiles(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's quote count and mean spread, excluding locked and crossed quotes."""
    return (
        quotes.where(is_two_sided() & (spread() > 0))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_quotes"), F.avg(spread_bps()).alias("avg_spread_bps")
        )
        .where(F.col("n_quotes") >= MIN_QUOTES)
    )


def assign_liquidity_tiers(
    quotes: DataFrame, model_dir: str, n_tiers: int = 4
) -> DataFrame:
    """Fit and save the tier model, and assign a tier to every symbol with enough quotes."""
    profiles = checkpoint(build_liquidity_profiles(quotes))
    model = fit_tiers(profiles, n_tiers)
    model.save(quotes.sparkSession, model_dir)
    return model.assign(profiles)


def fit_tiers(profiles: DataFrame, n_tiers: int) -> TierModel:
    """Fit k-means, initialized from equal-sized quantile groups by quote count.

    Unlike the random initialization of Spark's ``KMeans``, this gives the same tiers on every run,
    and never a higher within-cluster variance than ranking symbols by quote count would.
    """
    scaling = _fit_scaling(profiles)
    points = _with_scaled_features(profiles, scaling)
    point = F.struct(*_AXES)
    mean = F.struct(*map(F.avg, _AXES))
    initial_centroids = (
        _with_quantile_groups(points, n_tiers).groupBy("group").agg(mean)
    )
    centroids = [tuple(centroid) for _, centroid in sorted(initial_centroids.collect())]
    while True:
        clusters = sorted(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(F.col("nearest.index").alias("number"))
            .agg(
                mean.alias("mean"),
                F.max(F.struct("nearest.distance", point.alias("point"))).alias(
                    "farthest"
                ),
                (F.min(point) != F.max(point)).alias("can_split"),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        outliers = [cluster.farthest for cluster in clusters if cluster.can_split]
        if len(clusters) < n_tiers and outliers:
            centroids = [*means, tuple(max(outliers).point)]
        elif any(
            math.dist(c.mean, centroids[c.number]) > _CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            centroids = means
        else:
            most_quoted_first = sorted(
                clusters, key=lambda cluster: cluster.mean, reverse=True
            )
            return TierModel(
                scaling, [centroids[cluster.number] for cluster in most_quoted_first]
            )


def _fit_scaling(profiles: DataFrame) -> dict[str, Point]:
    def scaling_params(value: Column) -> Column:
        factor = F.when(
            F.min(value) < F.max(value), F.try_divide(F.lit(1), F.stddev_pop(value))
        )
        return F.struct(F.avg(value), F.coalesce(factor, F.lit(0.0)))

    fitted = profiles.agg(
        *(scaling_params(F.log(name)) for name in _AXES.values())
    ).first()
    return {axis: tuple(values) for axis, values in zip(_AXES, fitted, strict=True)}


def _with_scaled_features(profiles: DataFrame, scaling: dict[str, Point]) -> DataFrame:
    return profiles.withColumns(
        {
            axis: (F.log(_AXES[axis]) - mean) * factor
            for axis, (mean, factor) in scaling.items()
        }
    )


def _with_quantile_groups(points: DataFrame, n_groups: int) -> DataFrame:
    """Add the ``group`` that ``ntile`` would give, without ranking all symbols in one task."""
    with_constant_key = points.withColumn("market", F.lit(0))
    ranked = scan(
        with_constant_key,
        ["market"],
        ["n_quotes", "symbol"],
        rank=count(),
        n=count(WindowFrame.ALL),
    )
    row_idx = F.col("rank") - 1
    size = F.floor(F.col("n") / n_groups)
    n_larger = F.col("n") % n_groups
    group = F.greatest(row_idx / (size + 1), F.try_divide(row_idx - n_larger, size))
    return ranked.withColumn("group", F.floor(group))


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` to and the ``index`` of the nearest centroid."""
    candidates = (
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(index).alias("index"),
        )
        for index, (x, y) in enumerate(centroids or [(0.0, 0.0)])
    )
    return F.array_min(F.array(*candidates))
