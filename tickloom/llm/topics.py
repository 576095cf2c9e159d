"""Derive token counts and coarse topics for data mixing when a corpus has neither.

Topics are clusters of residuals: the difference between a text's hashed word counts and the counts
expected for its language and length. Raw frequencies would cluster only by language and length.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    chunk_texts,
    hash_strings,
    offsets_to_run_ids,
    split_words,
)
from tickloom.llm.centroids import nearest
from tickloom.llm.corpus import null_to_empty
from tickloom.runtime.scratch import staged

_N_FEATURES = 256
_N_ITERATIONS = 10

# Floats are summed as integer multiples of this unit so that totals do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-26


def with_topics(docs_df: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add or replace ``n_tokens`` (whitespace-delimited word count) and ``topic`` (cluster id).

    Clusters are fitted on all texts; only the initial centroids and the per-language and
    per-cluster sums are collected to the driver. A text with no words gets 0 tokens and a null topic.
    """
    lang = null_to_empty(F.col("lang").cast("string"))
    texts_df = docs_df.select("text", lang.alias("lang"))
    with staged(
        texts_df.mapInArrow(_compute_packed_counts, "lang string, counts binary")
    ) as counts_df:
        languages = (
            counts_df.select("lang")
            .distinct()
            .toArrow()["lang"]
            .combine_chunks()
            .sort()
        )
        # The last row is a fallback for languages whose texts have no words.
        shape = len(languages) + 1, _N_FEATURES
        expected_freqs = 1.0 + _sum_by_group(
            counts_df, languages, shape, lambda lang_ids, counts: (lang_ids, counts)
        )
        expected_freqs /= expected_freqs.sum(axis=1, keepdims=True)
        centroids = _fit_centroids(counts_df, languages, expected_freqs, n_topics)
        # Per-language z-scores spread each language over all topics, so target marginals can be met.
        mean, std = _compute_score_moments(
            counts_df, languages, expected_freqs, centroids
        )

    @F.arrow_udf("n_tokens long, topic int")
    def assign_topics_udf(texts: pa.Array, langs: pa.Array) -> pa.Array:
        batch_lang_ids = (
            pc.index_in(langs, languages).fill_null(len(languages)).to_numpy()
        )
        n_tokens = np.zeros(len(texts), np.int64)
        topic = np.zeros(len(texts), np.int32)
        for chunk in chunk_texts(texts):
            counts = _compute_hashed_counts(texts[chunk])
            lang_ids = batch_lang_ids[chunk]
            z_scores = (
                _compute_residuals(counts, expected_freqs[lang_ids]) @ centroids.T
                - mean[lang_ids]
            ) / std[lang_ids]
            n_tokens[chunk], topic[chunk] = counts.sum(axis=1), z_scores.argmax(axis=1)
        columns = [pa.array(n_tokens), pa.array(topic, mask=n_tokens == 0)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])

    nested_df = docs_df.withColumn("topic", assign_topics_udf("text", lang))
    return nested_df.withColumns(
        {"topic": nested_df["topic.topic"], "n_tokens": nested_df["topic.n_tokens"]}
    )


def _compute_hashed_counts(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    feature_ids = (hash_strings(pc.utf8_lower(words.distinct)) % _N_FEATURES).astype(
        np.int64
    )
    flat_idx = (
        offsets_to_run_ids(words.offsets) * _N_FEATURES + feature_ids[words.codes]
    )
    return np.bincount(flat_idx, minlength=len(texts) * _N_FEATURES).reshape(
        -1, _N_FEATURES
    )


def _compute_packed_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            counts = _compute_hashed_counts(batch["text"][chunk]).astype("<u4")
            packed = pa.array([row.tobytes() for row in counts], pa.binary())
            rows = pa.record_batch({"lang": batch["lang"][chunk], "counts": packed})
            yield rows.filter(counts.any(axis=1))


def _unpack_counts(
    rows: pa.RecordBatch | pa.Table, languages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's index into ``languages`` and its unpacked word counts."""
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").reshape(
        -1, _N_FEATURES
    )
    return pc.index_in(rows["lang"], languages).to_numpy(), counts.astype(np.int64)


def _sum_by_group(
    counts_df: DataFrame,
    languages: pa.Array,
    shape: tuple[int, int],
    map_fn: Callable,
    unit: float = 1.0,
) -> np.ndarray:
    """Sum vectors by group. ``map_fn(lang_ids, counts)`` returns each text's group and vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["counts"], 1 << 19):
                groups, values = map_fn(*_unpack_counts(batch[chunk], languages))
                fixed_point = np.rint(values / unit).astype(np.int64)
                for group in np.unique(groups):
                    partial_sums[group] += fixed_point[groups == group].sum(axis=0)
        nonzero_idx = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"place": nonzero_idx, "total": partial_sums.flat[nonzero_idx]}
        )

    partial_sums_df = counts_df.mapInArrow(sum_partition, "place long, total long")
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    sums = np.zeros(shape)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy() * unit
    return sums


def _fit_centroids(
    counts_df: DataFrame, languages: pa.Array, expected_freqs: np.ndarray, n_topics: int
) -> np.ndarray:
    """Run k-means over all texts, seeded with the distinct texts that have the smallest hashes."""
    row_hash = F.xxhash64("lang", "counts")
    seed_hashes = (
        counts_df.select(row_hash.alias("key")).distinct().orderBy("key").take(n_topics)
    )
    if not seed_hashes:
        return np.zeros((1, _N_FEATURES))
    seeds = (
        counts_df.where(row_hash.isin([row.key for row in seed_hashes]))
        .distinct()
        .toArrow()
    )
    lang_ids, counts = _unpack_counts(seeds, languages)
    centroids = np.unique(_compute_residuals(counts, expected_freqs[lang_ids]), axis=0)

    def key_by_cluster(
        lang_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = _compute_residuals(counts, expected_freqs[lang_ids])
        return nearest(points, centroids), np.column_stack(
            [np.ones(len(points)), points]
        )

    for _ in range(_N_ITERATIONS):
        sums = _sum_by_group(
            counts_df,
            languages,
            (len(centroids), 1 + _N_FEATURES),
            key_by_cluster,
            _FIXED_POINT_UNIT,
        )
        new_centroids = np.divide(
            sums[:, 1:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _compute_score_moments(
    counts_df: DataFrame,
    languages: pa.Array,
    expected_freqs: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of text scores for each language and centroid."""

    def key_by_language(
        lang_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = _compute_residuals(counts, expected_freqs[lang_ids]) @ centroids.T
        return lang_ids, np.column_stack(
            [np.ones(len(scores)), scores, np.square(scores)]
        )

    sums = _sum_by_group(
        counts_df,
        languages,
        (len(expected_freqs), 1 + 2 * len(centroids)),
        key_by_language,
        _FIXED_POINT_UNIT,
    )
    mean, mean_square = np.hsplit(sums[:, 1:] / np.maximum(sums[:, :1], 1), 2)
    return mean, np.sqrt(np.maximum(mean_square - np.square(mean), _FIXED_POINT_UNIT))


def _compute_residuals(counts: np.ndarray, expected_freqs: np.ndarray) -> np.ndarray:
    """Return the L2-normalised Pearson residuals for each row of ``counts``."""
    residuals = (counts - counts.sum(axis=1, keepdims=True) * expected_freqs) / np.sqrt(
        expected_freqs
    )
    return residuals / np.maximum(
        np.linalg.norm(residuals, axis=1, keepdims=True), 1e-12
    )
