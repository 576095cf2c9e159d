"""Test the pivot index against brute-force top-k inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickloom.llm.pivot_search import PivotIndex, quantise


def make_vectors_df(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors.withColumns(
        dict.fromkeys(("key", "score", "query", "rank"), F.lit("extra"))
    )


def brute_force_knn(rows, query_stride, k):
    valid_rows = [row for row in rows if None not in row]
    for position, (query_id, query) in enumerate(valid_rows):
        if query_id % query_stride == 0:
            candidates = valid_rows[:position] + valid_rows[position + 1 :]
            scored = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
            )


def assert_matches_brute_force(spark, rows, query_stride, k, **options):
    vectors = make_vectors_df(spark, rows)
    queries = vectors.where(F.col("vec_id") % query_stride == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    index = PivotIndex.build(vectors, **options)
    assert_same_rows(
        index.search(queries, k, skip_own=True), brute_force_knn(rows, query_stride, k)
    )
    return index


def test_matches_brute_force_with_varied_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 10, (1500, 4)) * rng.integers(1, 6, (1500, 1))
    points[::3] = [45, 45, 45, 45]
    assert_matches_brute_force(
        spark, list(enumerate(points.tolist())), 20, 5, n_rings=16, shard_cells=6400
    )


def test_bounds_prune_most_annuli_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = 200 * np.eye(6, dtype=int)[np.arange(3000) % 6] + rng.integers(
        -9, 10, (3000, 6)
    )
    index = assert_matches_brute_force(spark, list(enumerate(points.tolist())), 101, 5)
    fifth_best_scores = np.sort(points[:50] @ points.T)[:, [-5]]
    assert (index.annuli.bounds(points[:50]) >= fifth_best_scores).mean() < 0.5


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    large_value = 2**30 + 1
    rows = [
        *(
            (0, [large_value, 1]),
            (1, [large_value, 2]),
            (2, [large_value, 3]),
            (3, [0, 0]),
            (4, []),
            (5, [-1, 2, 7]),
        ),
        *(
            (6, [3, 4]),
            (6, [3, 4]),
            (6, [-3, 1]),
            (-7, [3, 4]),
            (8, None),
            (None, [9, 9]),
        ),
    ]
    assert_matches_brute_force(spark, rows, 1, 3)


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(0, [1, 2]), (1, [-5, -5])]])
def test_handles_fewer_than_k_vectors(spark, rows):
    assert_matches_brute_force(spark, rows, 1, 5)


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    quantised = [row[0] for row in df.select(quantise("vector")).collect()]
    assert quantised == [[128, -1], [], None, None, None, None, None]
