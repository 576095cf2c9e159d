"""Tests for the rule ensemble that scores text quality. The corrupted texts are synthetic."""

import numpy as np
import pytest

from tests.compare import get_query_plan
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    is_jvm_only_plan,
)
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.llm.quality_rules import (
    fit_quality,
    score_quality,
    compute_text_statistics,
)
from tickloom.runtime.scratch import written


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 8 > 1


def make_text(doc_id: int) -> str:
    """Generate a text. Low-quality ones are repetitive, or both uppercase and symbol-heavy."""
    text = generate_text(doc_id, 30 + doc_id % 70)
    low_quality = (
        f"{generate_text(doc_id, 3)} " * 20,
        text.upper().replace(" ", " # "),
    )
    return (
        *low_quality,
        text.upper(),
        text.replace(" ", " # "),
        text,
        text,
        text,
        text,
    )[doc_id % 8]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(500)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [(9000, 0), (9020, 1), (9020, 1), (None, 1), (9003, None)]
    labels_df = make_labels_df(
        spark, [(n, int(is_high_quality(n))) for n in range(500)] + edge_case_labels
    )
    return fit_quality(docs_df, labels_df, max_labelled=400)


def test_sparse_model_classifies_holdout_texts_with_jvm_only_plan(spark, model):
    holdout_df = written(
        make_documents_df(
            spark, [(doc_id, make_text(doc_id)) for doc_id in range(500, 800)]
        )
    )
    scored_df = score_quality(holdout_df, model)
    assert is_jvm_only_plan(
        get_query_plan(scored_df)
    ) and "Exchange" not in get_query_plan(scored_df)
    assert (
        np.mean(
            [
                (row.score >= 0.5) == is_high_quality(row.doc_id)
                for row in scored_df.collect()
            ]
        )
        > 0.98
    )
    assert len(model.weights) < 25 and any(len(rule) > 1 for rule in model.weights)


def test_compiled_rules_match_python_evaluation_on_edge_cases(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    rows = (
        compute_text_statistics(docs_df, "doc_id")
        .withColumn("score", model.score())
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        matched_weights = (
            w
            for r, w in model.weights.items()
            if all(c.holds(row[c.statistic]) for c in r)
        )
        assert row.score == pytest.approx(
            sigmoid(model.intercept + sum(matched_weights))
        )
    assert rows[0][1:] == rows[1][1:] and rows[6].n_words == 60_000


def test_filter_on_statistics_of_long_text_runs_in_linear_time(spark):
    stats_df = compute_text_statistics(
        written(make_documents_df(spark, make_edge_case_rows())), "doc_id"
    )
    assert (
        stats_df.where("distinct_pair_share > 0").count()
        == len(make_edge_case_rows()) - 3
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, low, high):
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(4)]
    )
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, make_labels_df(spark, labels))
    )
    [score] = {row.score for row in scored_df.collect()}
    assert low <= score <= high


def test_empty_table(spark, model):
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 20)) < 0.4
    labels = rng.random(3000) < sigmoid(features[:, :2] @ np.array([2.0, -3.0]))
    intercept, weights = fit_logistic(features, labels, np.ones(3000), penalty=40)
    gradient = (sigmoid(intercept + features @ weights) - labels) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-40, 40], abs=0.5)
        and np.abs(gradient[2:]).max() < 40
    )
