"""Test cross-parsing language ID against a naive substring search, using synthetic languages."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.language_id import (
    STRETCH,
    LanguageModel,
    fit_language_model,
    identify_languages,
)

LANGUAGES = {
    "plain": SYLLABLES,
    "backward": tuple(syllable[::-1] for syllable in SYLLABLES),
    "glyphs": tuple(chr(0x4E00 + offset) for offset in range(300)),
}


def make_labelled_docs(spark, doc_ids):
    """Build an imbalanced labelled dataset with 90% of the texts in one language."""
    languages = ["plain"] * 18 + ["backward", "glyphs"]
    rows = [
        (n, generate_text(n, 25, LANGUAGES[languages[n % 20]]), languages[n % 20])
        for n in doc_ids
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (1, None, "plain"),
        (2, "", "silent"),
        (3, "12 34", "digits"),
        (None, "ba ke", None),
    ]
    docs = make_labelled_docs(spark, range(400))
    return fit_language_model(
        docs.union(spark.createDataFrame(edge_cases, docs.schema)), 20_000
    )


def count_phrases_naive(text, sample):
    normalised_text, normalised_sample = (
        re.sub("[^a-z]+", " ", f" {x} ".lower()) for x in (text, sample)
    )
    n_phrases, phrase = 0, ""
    for position, char in enumerate(normalised_text):
        phrase += char
        if position == 0 or phrase not in normalised_sample:
            n_phrases, phrase = n_phrases + 1, char
    return n_phrases


def test_phrase_counts_match_naive_longest_substring_search():
    samples = {
        "one": generate_text(1, 400),
        "two": generate_text(2, 300, ("ab", "ba", "a", "c")),
    }
    texts = [
        generate_text(3, 500),
        "Ba, KE!! qq li",
        samples["two"][:900],
        "a",
        "abba" * 200,
    ]
    expected = [
        [count_phrases_naive(text, sample) for sample in samples.values()]
        for text in texts
    ]
    assert LanguageModel(samples).count_phrases(texts).tolist() == expected


def test_phrases_span_chunk_boundaries_but_not_text_boundaries():
    samples = {"long": generate_text(1, 400), "periodic": "a" * 7 + "bc" * 50}
    boundary_texts = ["a" * (STRETCH + offset) for offset in range(-4, 2)]
    texts = [samples["long"], "a" * 9 * STRETCH, "bc" * 4 * STRETCH, *boundary_texts]
    expected = [
        [count_phrases_naive(text, sample) for sample in samples.values()]
        for text in texts
    ]
    assert expected[0][0] == 1
    assert LanguageModel(samples).count_phrases(texts).tolist() == expected


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    held_out = make_labelled_docs(spark, range(400, 600))
    predictions = identify_languages(held_out, model).join(held_out, "doc_id")
    assert (
        predictions.where("lang_pred = lang AND score > 0.9 AND score <= 1").count()
        == 200
    )
    assert set(model.automata) == set(LANGUAGES)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_row = (
        1,
        f"{generate_text(1, 2000)} {generate_text(2, 9000, LANGUAGES['backward'])}",
    )
    mixed_prediction, *edge_cases = identify_languages(
        make_documents_df(spark, [mixed_row, *make_edge_case_rows()]), model
    ).collect()
    assert mixed_prediction.lang_pred == "backward"
    assert [row[1:] for row in edge_cases[:4]] == [("und", 0.0)] * 4
    assert len(edge_cases) == len(make_edge_case_rows()) and all(
        row.lang_pred in LANGUAGES for row in edge_cases[4:]
    )


def test_breaks_ties_alphabetically():
    [prediction] = (
        LanguageModel({"b": "same", "a": "same"})
        .predict(pa.array(["same"]))
        .to_pylist()
    )
    assert prediction == {"lang_pred": "a", "score": 0.5}


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_docs = make_documents_df(spark, [])
    empty_model = fit_language_model(empty_docs)
    assert identify_languages(empty_docs, empty_model).isEmpty()
    predictions = identify_languages(make_labelled_docs(spark, range(3)), empty_model)
    assert predictions.where(F.col("lang_pred") == "und").count() == 3
