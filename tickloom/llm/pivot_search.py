"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, which partitions the space
into annuli. By the triangle inequality, the distance from a query to any vector in an annulus is at
least the gap between the query's pivot distance and the annulus's radial range. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on the score. Each query probes
annuli in descending order of that bound, in waves of increasing size, and stops once the bound
falls below its k-th best score.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.centroids import fit_centroids, nearest
from tickloom.llm.corpus import bounded_sample
from tickloom.runtime.scratch import staged, working_tables, written

_INT64_MIN = np.iinfo(np.int64).min
_FIRST_WAVE, _WAVE_GROWTH = 4, 16
_MAX_BLOCK_ROWS = 1024


def quantise(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantise each vector component to ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or has a norm large
    enough (2^31 after scaling) that its scores could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_in_range = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < float(
        1 << 62
    )
    return F.when(is_in_range, F.transform(scaled, lambda x: F.floor(x)))


@dataclass(frozen=True)
class _AnnulusIndex:
    """Index metadata. Every array except ``pivots`` has one element per annulus."""

    pivots: np.ndarray
    key: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    max_square: np.ndarray
    n_shards: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score per query and annulus, allowing for rounding error."""
        sq_norms = np.square(queries, dtype=np.float64).sum(axis=1, keepdims=True)
        sq_norm_sums = sq_norms + np.square(self.pivots).sum(axis=1)
        distance = np.sqrt(np.maximum(sq_norm_sums - 2 * (queries @ self.pivots.T), 0))[
            :, self.pivot
        ]
        gap = np.maximum(distance - self.outer, self.inner - distance)
        gap = np.maximum(
            gap - 1e-6 * (np.sqrt(sq_norm_sums)[:, self.pivot] + self.outer), 0
        )
        return ((sq_norms + self.max_square) * (1 + 1e-9) - gap**2) / 2


@dataclass(frozen=True)
class PivotIndex:
    """Vector index stored as ``shards`` of bounded size, each belonging to a single annulus."""

    annuli: _AnnulusIndex
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 1024,
        n_rings: int = 4,
        sample_cells: int = 1 << 19,
        shard_cells: int = 1 << 17,
    ) -> "PivotIndex":
        """Build an index from integer ``vec_id, vector`` rows, skipping those where either is null.

        Pivots and ring radii are fitted on a sample of at most ``sample_cells`` components and
        affect only performance. Short vectors are zero-padded. Large annuli are hash-partitioned
        into shards of about ``shard_cells`` components.
        """
        vectors = vectors.select(F.col("vec_id").cast("long"), "vector").dropna()
        n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        dim = max(max_length or 0, 1)
        sample = bounded_sample(vectors, max(sample_cells // max(dim, 64), 1), "vec_id")
        points = _to_matrix(sample.toArrow()["vector"].combine_chunks(), dim)
        pivots = fit_centroids(points, min(math.isqrt(n_rows) // 8 + 1, max_pivots))
        pivot_ids, distance = _locate(points, pivots)
        radii = np.zeros((len(pivots), n_rings - 1))
        for i in np.unique(pivot_ids):
            radii[i] = np.quantile(
                distance[pivot_ids == i], np.arange(1, n_rings) / n_rings
            )

        schema = (
            "vec_id long, vector array<long>, key long, distance double, square double"
        )
        int64_vectors = vectors.withColumn(
            "vector", F.col("vector").cast("array<long>")
        )
        assigned = int64_vectors.mapInArrow(
            partial(_assign_index_keys, pivots, radii), schema
        )
        with staged(
            assigned.withColumn("row", F.monotonically_increasing_id())
        ) as keyed:
            metadata = written(
                keyed.groupBy("key").agg(
                    F.floor(F.col("key") / n_rings).alias("pivot"),
                    F.min("distance").alias("inner"),
                    F.max("distance").alias("outer"),
                    F.max("square").alias("max_square"),
                    F.ceil(F.count("*") * max(dim, 64) / shard_cells).alias("n_shards"),
                )
            )
            shards = written(
                keyed.join(F.broadcast(metadata.select("key", "n_shards")), "key")
                .withColumn("shard", F.pmod(F.xxhash64("row"), "n_shards"))
                .groupBy("key", "shard")
                .applyInArrow(
                    lambda rows: _pack_shard(rows, dim),
                    "key long, shard long, vec_ids binary, vectors binary",
                )
            )
        table = metadata.toArrow().sort_by("key")
        return cls(
            _AnnulusIndex(pivots, *(column.to_numpy() for column in table.columns)),
            shards,
        )

    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return the top ``k`` matches per ``query_id, vector`` as ``query_id, rank, vec_id, score``.

        Ties go to the smaller ``vec_id``. A query returns fewer than ``k`` rows only if the index
        has too few vectors. ``skip_own`` excludes one self-match; its duplicates remain eligible.
        Every query row is processed, including duplicates, unless its id or vector is null. Other
        columns are ignored. The result is empty if there are no queries or no indexed vectors.
        """
        n_best = k + skip_own
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        spark = queries.sparkSession
        with working_tables(spark) as save:
            valid_queries = queries.select(
                F.col("query_id").cast("long"), "vector"
            ).dropna()
            keyed_queries = save(
                valid_queries.withColumn("query", F.monotonically_increasing_id())
            )
            top_k = spark.sql(
                "SELECT 0L AS query, 0L AS vec_id, 0L AS score, 0 AS rank LIMIT 0"
            )
            wave = slice(0, _FIRST_WAVE)
            while wave.start < len(self.annuli.key):
                thresholds = top_k.where(F.col("rank") == n_best).select(
                    "query", "score"
                )
                probes = keyed_queries.join(thresholds, "query", "left").mapInArrow(
                    partial(_plan_shard_probes, self.annuli, wave),
                    "key long, shard long, queries binary, to_beat binary, asked binary",
                )
                candidates = probes.join(self.shards, ["key", "shard"]).mapInArrow(
                    partial(_score_shard_probes, n_best),
                    "query long, vec_id long, score long",
                )
                merged = candidates.union(top_k.drop("rank"))
                ranked = merged.withColumn("rank", F.row_number().over(rank_window))
                top_k = save(ranked.where(F.col("rank") <= n_best))
                wave = slice(wave.stop, wave.stop * _WAVE_GROWTH)

            self_score = F.aggregate(
                "vector", F.lit(0).cast("long"), lambda acc, x: acc + x * x
            )
            is_self_match = (F.col("vec_id") == F.col("query_id")) & (
                F.col("score") == self_score
            )
            self_rank = F.min(F.when(is_self_match & skip_own, F.col("rank")))
            return written(
                top_k.join(keyed_queries, "query")
                .withColumn("own_rank", self_rank.over(Window.partitionBy("query")))
                .where(~F.col("rank").eqNullSafe(F.col("own_rank")))
                .select(
                    "query_id",
                    F.row_number().over(rank_window).alias("rank"),
                    "vec_id",
                    "score",
                )
                .where(F.col("rank") <= k)
            )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _to_bytes(values: np.ndarray) -> bytes:
    """Serialise an integer array using the smallest signed dtype that fits its values."""
    dtype = np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
    buffer = io.BytesIO()
    np.save(buffer, values.astype(dtype))
    return buffer.getvalue()


def _from_bytes(packed: pa.BinaryScalar) -> np.ndarray:
    return np.load(io.BytesIO(packed.as_py())).astype(np.int64)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BLOCK_ROWS):
            yield batch.slice(start, _MAX_BLOCK_ROWS)


def _locate(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pivot_ids = nearest(points.astype(np.float64), pivots)
    return pivot_ids, np.linalg.norm(points - pivots[pivot_ids], axis=1)


def _assign_index_keys(
    pivots: np.ndarray, radii: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        points = _to_matrix(block["vector"], pivots.shape[1])
        pivot_ids, distance = _locate(points, pivots)
        ring_ids = (distance[:, None] > radii[pivot_ids]).sum(axis=1)
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "vector": block["vector"],
                "key": pivot_ids * (radii.shape[1] + 1) + ring_ids,
                "distance": distance,
                "square": np.square(points, dtype=np.float64).sum(axis=1),
            }
        )


def _pack_shard(rows: pa.Table, dim: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    return pa.table(
        {
            "key": rows["key"][:1],
            "shard": rows["shard"][:1],
            "vec_ids": [_to_bytes(rows["vec_id"].to_numpy())],
            "vectors": [_to_bytes(_to_matrix(rows["vector"].combine_chunks(), dim))],
        }
    )


def _plan_shard_probes(
    annuli: _AnnulusIndex, wave: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and shard, with the queries probing that shard in this wave."""
    for block in _iter_blocks(batches):
        queries = _to_matrix(block["vector"], annuli.pivots.shape[1])
        thresholds = block["score"].fill_null(_INT64_MIN).to_numpy()
        bounds = annuli.bounds(queries)
        probe_mask = np.zeros(bounds.shape, bool)
        np.put_along_axis(
            probe_mask,
            np.argsort(-bounds, axis=1, kind="stable")[:, wave],
            True,
            axis=1,
        )
        probe_mask &= bounds >= thresholds[:, None]
        columns = {
            "queries": block["query"].to_numpy(),
            "to_beat": thresholds,
            "asked": queries,
        }
        for annulus in np.flatnonzero(probe_mask.any(axis=0)):
            payload = {
                name: [_to_bytes(x[probe_mask[:, annulus]])]
                for name, x in columns.items()
            }
            for shard in range(annuli.n_shards[annulus]):
                yield pa.record_batch(
                    {"key": [annuli.key[annulus]], "shard": [shard], **payload}
                )


def _score_shard_probes(
    n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``n_best`` matches per query and shard that meet the query's score threshold."""
    for batch in batches:
        columns = batch.select(
            ["queries", "to_beat", "asked", "vec_ids", "vectors"]
        ).columns
        for probe in zip(*columns):
            query_keys, thresholds, queries, vec_ids, vectors = map(_from_bytes, probe)
            # float64 matrix multiplication is much faster, and exact while all sums are below 2^53.
            score_bound = (
                int(np.abs(queries).max())
                * int(np.abs(vectors).max())
                * queries.shape[1]
            )
            dtype = np.float64 if score_bound < 1 << 53 else np.int64
            scores = (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)

            kth = max(len(vec_ids) - n_best, 0)
            min_scores = np.maximum(
                thresholds, np.partition(scores, kth, axis=1)[:, kth]
            )
            row, column = np.nonzero(scores >= min_scores[:, None])
            column = column[np.lexsort((column, -scores[row, column], row))]
            top_k_mask = np.arange(len(row)) - np.searchsorted(row, row) < n_best
            row, column = row[top_k_mask], column[top_k_mask]
            yield pa.record_batch(
                {
                    "query": query_keys[row],
                    "vec_id": vec_ids[column],
                    "score": scores[row, column],
                }
            )
