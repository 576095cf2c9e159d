"""Test raking, sampling to target proportions, and the topic assignment used as a margin."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, table_to_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tickloom.llm.mixing import Margin, calibrate, build_mixture_report, rake
from tickloom.llm.topics import with_topics


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed towards one source, with language and length dependent on source."""
    source = F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "small")
    is_first_lang = F.pmod(F.hash("id"), F.lit(10)) < F.when(
        source == "big", 8
    ).otherwise(4)
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        F.when(is_first_lang, "aa").otherwise("bb").alias("lang"),
        (F.col("id") % 3).alias("topic"),
        (F.col("id") % 7 * F.when(source == "big", 30).otherwise(20)).alias("n_tokens"),
    )


def test_all_margins_meet_targets_simultaneously(corpus):
    margins = [
        Margin("source", {"big": 5, "small": 4, None: 1}),
        Margin("lang", {"aa": 1, "bb": 1}),
        Margin("topic", {0: 0.6, 1: 0.4}),
    ]
    target_shares = {
        "big": 0.5,
        "small": 0.4,
        None: 0.1,
        "aa": 0.5,
        "bb": 0.5,
        "0": 0.6,
        "1": 0.4,
        "2": 0,
    }
    budget = 0.3 * corpus.agg(F.sum("n_tokens")).first()[0]
    report = build_mixture_report(
        calibrate(corpus, margins, token_share=0.3), margins
    ).collect()
    assert {row.value: row.expected_tokens / budget for row in report} == pytest.approx(
        target_shares
    )
    sampled_shares = {row.value: row.sampled_tokens / budget for row in report}
    assert sampled_shares == pytest.approx(target_shares, abs=0.02)


def test_full_flattening_weights_categories_equally(corpus):
    margins = [Margin("source", flattening=0)]
    report = build_mixture_report(
        calibrate(corpus, margins, token_share=0.3), margins
    ).collect()
    allocated_tokens = {row.value: row.expected_tokens for row in report}
    available_tokens = {row.value: row.tokens for row in report}
    quota = (0.3 * sum(available_tokens.values()) - available_tokens[None]) / 2
    assert allocated_tokens == pytest.approx(
        {"big": quota, "small": quota, None: available_tokens[None]}
    )


def test_high_cardinality_margin_has_target_per_category(any_spark):
    sizes = np.arange(100, 1600)
    rows = [(size, str(size), size) for size in sizes.tolist()]
    docs = any_spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    result = sorted(calibrate(docs, [Margin("source")], token_share=0.1).collect())
    target_tokens = 0.1 * sizes.sum() * np.sqrt(sizes) / np.sqrt(sizes).sum()
    assert [row.probability * row.n_tokens for row in result] == pytest.approx(
        target_tokens
    )


def test_join_based_raking_matches_in_memory_raking(spark, cramped_spark):
    source_sizes = {"big": 50, "small": 2, None: 30, "omitted": 9}
    rows = [
        (0, source, "ab"[n], size * n)
        for source, size in source_sizes.items()
        for n in range(2)
    ]
    margins = [Margin("lang"), Margin("source", {"big": 1, "small": 1, None: 1})]
    schema = "doc_id long, source string, lang string, n_tokens long"
    in_memory, join_based = (
        calibrate(session.createDataFrame(rows, schema), margins)
        .sort("source", "lang")
        .collect()
        for session in (spark, cramped_spark)
    )
    assert [row.probability for row in join_based] == pytest.approx(
        [row.probability for row in in_memory]
    )


def test_undersized_category_is_fully_sampled_and_shortfall_is_redistributed():
    probabilities = rake(
        np.array([10.0, 90.0, 100.0]), np.array([[0, 1, 2]]), [np.ones(3)], 0.5
    )
    assert probabilities == pytest.approx([1, 0.5, 0.45])


def test_last_margin_takes_precedence_when_margins_conflict():
    weights = [np.array([0.9, 0.1]), np.array([0.3, 0.7])]
    probabilities = rake(
        np.array([100.0, 100.0]), np.array([[0, 1], [0, 1]]), weights, 0.5
    )
    assert probabilities == pytest.approx([0.3, 0.7])


def test_sampling_does_not_depend_on_partitioning(corpus):
    baseline, repartitioned = (
        calibrate(docs).where("sampled") for docs in (corpus, corpus.repartition(7))
    )
    assert_same_rows(
        baseline.select("doc_id"), table_to_rows(repartitioned.select("doc_id"))
    )


def test_topics_are_independent_of_language(spark):
    stems = [("ba", "ke"), ("li", "mo"), ("nu", "ra"), ("se", "ti")]
    rows = [
        (
            n,
            f"{generate_text(n, 300, stems[n % 2])} {generate_text(n, 60, stems[2 + n // 2 % 2])}",
            str(n % 2),
        )
        for n in range(80)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assignments = {
        (row.doc_id // 2 % 2, row.topic)
        for row in with_topics(docs, n_topics=2).collect()
    }
    assert assignments in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_each_rare_language_spans_all_topics(spark):
    rows = [(n, generate_text(n, 20), "common") for n in range(20_000)]
    rows += [
        (-n, generate_text(n, 60, ("xo", f"y{n % 40}")), f"rare {n % 40}")
        for n in range(1, 161)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    topic_counts = (
        with_topics(docs, n_topics=2).groupBy("lang").agg(F.count_distinct("topic"))
    )
    assert [n_topics for _, n_topics in topic_counts.collect()] == [2] * 41


def test_edge_case_rows_keep_columns_and_get_sampling_probability(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = calibrate(with_topics(docs))
    assert_same_rows(result.select(*docs.columns), table_to_rows(docs))
    rows = result.collect()
    assert [(row.n_tokens, row.topic) for row in rows[:3]] == [(0, None)] * 3
    assert rows[6].n_tokens == 60_000 and rows[7] == rows[8]
    assert all(0 < row.probability <= 1 for row in rows)


def test_empty_table(spark):
    assert calibrate(with_topics(make_documents_df(spark, []))).isEmpty()


def test_rejects_table_exceeding_max_cells(corpus):
    with pytest.raises(ValueError, match="cells"):
        calibrate(corpus, max_cells=5)
