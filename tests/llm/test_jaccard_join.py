"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, table_to_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tickloom.llm import jaccard_join
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tickloom.llm.universe import ShingleSimilarity, band_signature
from tickloom.runtime.scratch import written


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(rows, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if 2 * min_size >= max_size and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], similarity.percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def get_min_doc_id(label):
        ids = (
            doc_id for (doc_id, _), row_label in zip(rows, labels) if row_label == label
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def assert_matches_brute_force(spark, rows, similarity=ShingleSimilarity(), **options):
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows).repartition(5), similarity, **options
    )
    assert_same_rows(
        groups.drop("text_key", "is_first"), brute_force_groups(rows, similarity)
    )


def make_borderline_texts():
    """For each size, yield a text plus truncated and edited variants near the Jaccard threshold."""
    for size in [*range(1, 70), 95, 96, 127, 128, 129, 170, 171, 255, 256, 700]:
        words = [f"w{size}x{position}" for position in range(size + 4)]
        yield " ".join(words)
        yield " ".join(words[: 4 + -(-3 * size // 4) - size % 2])
        yield " ".join(
            [
                *words[size // 7 + size % 3 // 2 :],
                *generate_text(size, size // 7).split(),
            ]
        )


def test_finds_pairs_at_threshold_within_and_across_bands(spark):
    case_variants = [
        (8000, "A b C d E f"),
        (8001, "a\tB c  D\ne F"),
        (8002, "É b"),
        (8003, "é b"),
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(make_borderline_texts()),
            *case_variants,
            *make_edge_case_rows(),
            (8004, None),
        ],
    )


def test_loose_cluster_and_long_chain_match_brute_force_with_small_blocks(spark):
    base_text = generate_text(7, 120)
    words = generate_text(8, 700).split()
    cluster = [
        replace_random_words(base_text, n, generate_text(n, n % 9).split())
        for n in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 600, 12)]
    texts = cluster + chain
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), block_shingles=1500)


def test_custom_threshold_and_width_with_broadcast_disabled(cramped_spark):
    texts = [generate_text(seed, 2 + seed % 9, ("a", "b")) for seed in range(40)]
    assert_matches_brute_force(
        cramped_spark, list(enumerate(texts)), ShingleSimilarity(percent=60, width=1)
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    cluster = [
        replace_random_words(generate_text(7, 90), n, generate_text(n, n % 4).split())
        for n in range(40)
    ]
    shingle_sets = {
        hashlib.sha256(text.encode()).digest()[:16]: get_shingles(text, 5)
        for text in cluster
    }
    expected = [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], 75)
    ]
    assert_same_rows(
        find_similar_pairs(
            make_documents_df(spark, enumerate(cluster)), block_shingles=900
        ),
        expected,
    )


def test_candidates_include_all_similar_pairs_and_exclude_footer_only_matches(spark):
    footer = generate_text(0, 40)
    texts = [
        *make_borderline_texts(),
        *(f"{generate_text(seed, 60)} {footer}" for seed in range(1, 41)),
    ]
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    nodes = nodes.withColumn("as_guest", F.lit(True))
    postings = jaccard_join._build_postings(nodes, ShingleSimilarity(), written)
    matches = postings.where("probes").join(postings.where("NOT probes"), "list")
    candidates = {
        frozenset((row[1], row[3]))
        for row in table_to_rows(matches)
        if row[1] != row[3]
    }

    shingle_sets = [get_shingles(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    assert {
        frozenset((a, b))
        for a, b in pairs
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 75)
    } <= candidates
    assert all(min(pair) < len(texts) - 40 for pair in candidates)


def test_probes_whole_band_when_shingles_skew_to_one_segment():
    class SkewedSimilarity(ShingleSimilarity):
        def hashed_sets(self, texts):
            return np.arange(1, 9, dtype=np.uint64), np.array([8])

    batch = pa.record_batch(
        {"node": [1], "text": ["eight shingles"], "as_guest": [False]}
    )
    *_, whole_band_entries = jaccard_join._generate_index_entries(
        SkewedSimilarity(), iter([batch])
    )
    [entry] = whole_band_entries.to_pylist()
    assert entry["signature"] == band_signature(np.array([4])).view(np.int64)[0]
    assert entry["segment"] is not None and entry["spare"] < 0


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(5, 80)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, ""),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        deduplicated, table_to_rows(make_documents_df(spark, [rows[1], *rows[-2:]]))
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_threshold_that_could_span_three_bands():
    with pytest.raises(ValueError):
        ShingleSimilarity(percent=40)
