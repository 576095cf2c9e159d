"""Test the corpus pipeline on a synthetic corpus with one test case per stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.texts import (
    INSULTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tickloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from tickloom.runtime.scratch import written

FOOTER = "Subscribe to our letter today"
CLEAN = {n: generate_text(100 + n, 80) for n in range(200)}
TOXIC = {
    n: replace_random_words(generate_text(n, 80), n, INSULTS) for n in range(1000, 1050)
}
COPIES = {2000: CLEAN[50], 2001: f"{CLEAN[51]} more", 2002: FOOTER}


def write_corpus(spark, corpus_dir, rows) -> str:
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id, _ in rows]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory) -> dict[str, list]:
    texts_with_footer = {n: f"{CLEAN[n]}\n{FOOTER}" for n in range(10)}
    rows = [
        *(CLEAN | texts_with_footer | TOXIC | COPIES).items(),
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def get_sorted_ids(rows) -> list:
    return sorted((row[0] for row in rows), key=str)


def test_intermediate_stages_return_document_columns(kept):
    assert [tuple(rows[0].asDict()) for rows in kept.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4


def test_only_toxic_documents_are_rejected(kept):
    assert get_sorted_ids(kept["toxicity"]) == get_sorted_ids(
        [*(CLEAN | COPIES).items(), *make_edge_case_rows()]
    )


def test_deduplicates_footer_and_updates_n_chars(kept):
    rows = [row for row in kept["line_dedup"] if row.text]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len(kept["line_dedup"]) == len(kept["toxicity"]) - 1


def test_keeps_one_document_per_near_duplicate_group(kept):
    assert get_sorted_ids(kept["jaccard_join"]) == get_sorted_ids(
        [*CLEAN.items(), *set(make_edge_case_rows())]
    )


def test_mixture_is_proper_subset_and_fully_encoded(kept):
    assert set(kept["mixing"]) < set(kept["jaccard_join"])
    expected_digests = {
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in kept["mixing"]
    }
    assert {(row.doc_id, row.decoded_sha256) for row in kept["bpe"]} == expected_digests
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in kept["bpe"])


def test_empty_corpus_passes_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
