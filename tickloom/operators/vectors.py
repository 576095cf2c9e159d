"""Distributed linear algebra on keyed vectors, using blocks that each fit in task memory."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.slices import n_tasks
from tickloom.settings import MAX_TASK_CELLS

# Round scores to this many decimals for ranking, so floating-point error does not break true ties.
_RANKING_DECIMALS = 12

_CHUNKS_IN_MEMORY = 4
_MAX_BASIS_WIDTH = 256
_MAX_PASSES = 1_000
_RESIDUAL_TOLERANCE = 1e-11


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array."""
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's top ``n`` scores without sorting; lowest index wins ties."""
    remaining = scores.round(_RANKING_DECIMALS)
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(n, scores.shape[1])), dtype=int)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[row_indices, top_indices[:, rank]] = -np.inf
    return top_indices


def _pack(rows: pa.Table) -> pa.Table:
    """Serialise one chunk of a block's vectors into a single row, sorted by key."""
    rows = rows.sort_by("key")
    matrix_bytes = as_matrix(rows["vector"]).tobytes()
    keys = rows["key"].to_pylist()
    group_columns = {name: rows[name][:1] for name in ("block", "chunk")}
    return pa.table({**group_columns, "keys": [keys], "cells": [matrix_bytes]})


def _unpack_matrix(row: dict) -> np.ndarray:
    return np.frombuffer(row["cells"]).reshape(len(row["keys"]), -1)


def _top_k_per_tile(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each tile's dot products over its presorted chunks and yield the top candidates."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (low, high), tile in groupby(rows, itemgetter("low", "high")):
        scores = 0.0
        for _, (left, *rest) in groupby(tile, itemgetter("chunk")):
            right = rest[0] if rest else left
            scores += _unpack_matrix(left) @ _unpack_matrix(right).T
        # Skip tiles where one of the two blocks is empty.
        if (left["block"], right["block"]) != (low, high):
            continue
        directions = [(left, right, scores), (right, left, scores.T)]
        for query_block, peer_block, score_matrix in directions[: 1 + (low != high)]:
            # Take k + 1 because a vector may match itself.
            top_indices = _top_n_indices(score_matrix, k + 1)
            yield pa.record_batch(
                {
                    "key": pa.array(query_block["keys"]).take(
                        np.arange(len(top_indices)).repeat(top_indices.shape[1])
                    ),
                    "peer": pa.array(peer_block["keys"]).take(top_indices.ravel()),
                    "score": np.take_along_axis(
                        score_matrix, top_indices, axis=1
                    ).ravel(),
                }
            )


@dataclass(frozen=True)
class Vectors:
    """``count`` rows, each with a string ``key`` and a ``vector`` of ``length`` doubles."""

    rows: DataFrame
    count: int
    length: int

    def nearest(self, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbours (``peer``) per ``key`` by dot product (``score``).

        The result is exact without materialising all pairs as rows: each task multiplies two blocks
        and emits only each vector's top candidates in the other block. Ties go to the smaller key.

        Dot products are accumulated over chunks of dimensions, so block size does not depend on
        ``length``. There are enough blocks to give every task a tile (a pair of blocks).
        """
        spark = self.rows.sparkSession
        max_cells = MAX_TASK_CELLS.get(spark)
        blocks_for_parallelism = min(math.isqrt(2 * n_tasks(spark)), self.count)
        n_blocks = max(
            1, blocks_for_parallelism, math.ceil(self.count / math.isqrt(max_cells))
        )
        chunk_length = max(
            1, max_cells * n_blocks // (_CHUNKS_IN_MEMORY * max(self.count, 1))
        )
        chunk_starts = F.sequence(
            F.lit(1), F.lit(max(self.length, 1)), F.lit(chunk_length)
        )
        chunks = F.transform(
            chunk_starts, lambda start: F.slice("vector", start, chunk_length)
        )
        packed_df = (
            self.rows.select("key", F.posexplode(chunks).alias("chunk", "vector"))
            .withColumn("block", F.pmod(F.hash("key"), F.lit(n_blocks)))
            .groupBy("block", "chunk")
            .applyInArrow(
                _pack, "block int, chunk int, keys array<string>, cells binary"
            )
        )
        rank_window = Window.partitionBy("key").orderBy(
            F.round("score", _RANKING_DECIMALS).desc(), "peer"
        )
        return (
            packed_df.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            )
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .repartition(n_tasks(spark), "low", "high")
            .sortWithinPartitions("low", "high", "chunk", "block")
            .mapInArrow(
                partial(_top_k_per_tile, k), "key string, peer string, score double"
            )
            .where(F.col("key") != F.col("peer"))
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
        )

    def leading_eigenvector(self) -> tuple[float, DataFrame]:
        """Return the Gram matrix's largest eigenvalue and each key's eigenvector ``entry``.

        The eigenvector has unit norm and a non-negative sum. The Gram matrix is never materialised.
        Subspace iteration runs in feature space, so each pass collects only a narrow matrix of
        ``length`` rows from the executors, and low-dimensional vectors need a single pass.
        """
        if self.count == 0:
            return 0.0, self.rows.select("key", F.lit(0.0).alias("entry"))
        max_cells = MAX_TASK_CELLS.get(self.rows.sparkSession)
        basis_width = min(
            self.length, _MAX_BASIS_WIDTH, max(1, max_cells // self.length)
        )
        product = np.random.default_rng(0).standard_normal((self.length, basis_width))
        for _ in range(_MAX_PASSES):
            basis = np.linalg.qr(product).Q
            product, vector_sum = self._scatter_times(basis)
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
            eigenvalue = float(eigenvalues[-1])
            direction = basis @ eigenvectors[:, -1]
            if (
                np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * direction)
                <= _RESIDUAL_TOLERANCE * eigenvalue
            ):
                scale = math.copysign(1 / math.sqrt(eigenvalue), vector_sum @ direction)
                return eigenvalue, self._times(scale * direction)
        raise ArithmeticError(
            f"the leading eigenvector did not settle in {_MAX_PASSES} passes"
        )

    def _scatter_times(self, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``X.T @ X @ basis`` and the sum of the vectors, where X has one vector per row."""
        shape = (basis.shape[0], basis.shape[1] + 1)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                matrix = as_matrix(batch["vector"])
                sums += matrix.T @ np.column_stack(
                    [matrix @ basis, np.ones(len(matrix))]
                )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

        partial_sums = self.rows.select("vector").mapInArrow(
            compute_partial_sums, "cell bigint, value double"
        )
        cell_totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        sums = cell_totals["value"].to_numpy().reshape(shape)
        return sums[:, :-1], sums[:, -1]

    def _times(self, direction: np.ndarray) -> DataFrame:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = as_matrix(batch["vector"]) @ direction
                yield pa.record_batch({"key": batch["key"], "entry": entries})

        return self.rows.mapInArrow(multiply, "key string, entry double")
