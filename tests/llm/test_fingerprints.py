"""Test MinHash similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    is_jvm_only_plan,
)
from tickloom.llm.fingerprints import MinHash
from tickloom.runtime.scratch import written


def estimate_similarities(spark, minhash, pairs):
    texts = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = texts.select(
        *(minhash.fingerprint(name).alias(name) for name in texts.columns)
    )
    return np.array(
        [
            row[0]
            for row in fingerprints.select(minhash.likeness("one", "other")).collect()
        ]
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(n_bins=512, bits=1), MinHash(128, 16)]
)
@pytest.mark.parametrize("n_shingles", [3, 30, 900])
def test_estimate_is_unbiased_regardless_of_empty_bins(spark, minhash, n_shingles):
    """Two windows offset by a third of their shingles have a Jaccard similarity of 0.5."""
    shift, length = n_shingles // 3, n_shingles + 4
    word_lists = (
        [f"w{pair_id}x{position}" for position in range(length + shift)]
        for pair_id in range(60)
    )
    pairs = [
        (" ".join(words[:length]), " ".join(words[shift:])) for words in word_lists
    ]
    estimates = estimate_similarities(spark, minhash, pairs)
    assert estimates.mean() == pytest.approx(0.5, abs=0.025) and estimates.std() < 0.07


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHash(), [(f"a{n}", f"b{n}") for n in range(200)]
        ).max()
        < 0.1
    )


def test_fingerprint_covers_full_text_and_ignores_case_and_whitespace(spark):
    prefix = generate_text(1, 30_000)
    pairs = [
        (f"{prefix} {generate_text(2, 30_000)}", prefix),
        ("A b  C\nd", "a B c d "),
        (None, " "),
    ]
    assert estimate_similarities(spark, MinHash(), pairs).tolist() == [
        pytest.approx(0.5, abs=0.1),
        1,
        1,
    ]


def test_fingerprints_edge_case_rows_with_jvm_only_plan(spark):
    minhash = MinHash()
    fingerprints = written(make_documents_df(spark, make_edge_case_rows())).select(
        minhash.fingerprint("text").alias("own")
    )
    assert is_jvm_only_plan(get_query_plan(fingerprints))
    assert fingerprints.where(F.col("own").rlike("^[0-9a-f]{256}$")).count() == len(
        make_edge_case_rows()
    )
    assert (
        fingerprints.select(
            minhash.likeness("own", F.lit(None).cast("string"))
        ).first()[0]
        is None
    )
    assert make_documents_df(spark, []).select(minhash.fingerprint("text")).isEmpty()
