"""Tests for toxic passage detection. The insults are made-up nonsense words."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, table_to_rows
from tests.llm.texts import (
    INSULTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tickloom.llm.toxicity import (
    ExtremeValueDistribution,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)


def make_text(doc_id: int) -> str:
    """Generate a text. Every fifth one is toxic, and a few others contain a single insult."""
    insults = INSULTS if doc_id % 5 == 0 else INSULTS[:1] if doc_id % 47 == 0 else ()
    return replace_random_words(
        generate_text(doc_id, 60 + doc_id % 90), doc_id, insults
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [
        (9000, 0),
        (9001, 1),
        (9020, 0),
        (9020, 0),
        (None, 1),
        (9003, None),
        (12345, 1),
    ]
    return fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels
        ),
    )


def find_max_segments_recursive(scores, offset=0):
    spans = combinations(range(len(scores) + 1), 2)
    best = max(((sum(scores[a:b]), a - b, -a) for a, b in spans), default=(0, 0, 0))
    total = best[0]
    start = -best[2]
    end = -best[2] - best[1]
    if total <= 0:
        return []
    left_segments = find_max_segments_recursive(scores[:start], offset)
    right_segments = find_max_segments_recursive(scores[end:], offset + end)
    return [*left_segments, (offset + start, offset + end, total), *right_segments]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [index for index, score in enumerate(scores) if score > 0]
    segments = maximal_segments(positions, [scores[index] for index in positions], -2)
    assert segments == find_max_segments_recursive(scores)


def test_same_segment_is_less_significant_in_longer_text():
    distribution = ExtremeValueDistribution(rate=0.01, decay=0.5)
    assert distribution.surprise(10, 100) > distribution.surprise(10, 10_000) > 0
    assert distribution.surprise(1e6, 100) == pytest.approx(5e5)


def test_classifies_holdout_texts(spark, model):
    holdout_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400, 700)]
    )
    scored_rows = score_toxicity(holdout_df, model).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(400, 700, 5)
    )


def test_detects_all_passages_including_at_end_of_long_text(spark, model):
    first = "GROBNIK, snarfle & wretchet-blagard"
    last = "blagard é grobnik snarfle wretchet"
    text = f"🙂 {generate_text(1, 50)} {first}! {generate_text(2, 30_000)} {last}."
    [row] = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        last,
    ]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    non_toxic_df = drop_toxic(
        make_documents_df(spark, [(1, make_text(500)), *make_edge_case_rows()]), model
    )
    assert_same_rows(
        non_toxic_df, table_to_rows(make_documents_df(spark, make_edge_case_rows()))
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(6)]
    )
    degenerate_model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert {
        row.score for row in score_toxicity(docs_df, degenerate_model).collect()
    } == {0.0}


def test_empty_table(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
