"""Test word-table BPE encoding against the reference tokenizer run on full texts."""

import os
import random
import re
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, get_query_plan
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tickloom.llm import bpe
from tickloom.llm.queries import VOCABULARY_FILE, with_digests

# Contractions, whitespace variants, a special token, and characters from recent Unicode versions.
FRAGMENTS = (
    *(
        "the",
        "Word",
        "42",
        "'s",
        "'ll",
        "'",
        ".",
        "!!",
        "-",
        "<|endoftext|>",
        "<|",
        "é",
        "é",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", " ", "\x85", "\x1c", "\x00"),
    *("漢字", "🙂", "½", "​", "\U00011f04", "\U0001e4f1", "﻿"),
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


@pytest.mark.parametrize("max_common_words", [0, 300, 500_000])
def test_encoding_matches_tokenizer_and_round_trips(
    spark, vocabulary, tokenizer, max_common_words
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    rows = [
        *enumerate(random_texts),
        *make_edge_case_rows(),
        (8000, "ab" * 20_000),
        (8001, "a b " * 150_000),
    ]

    def make_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return doc_id, struct.pack(f"<{len(ids)}I", *ids), text or ""

    encoded = bpe.encode(make_documents_df(spark, rows), vocabulary, max_common_words)
    assert_same_rows(
        bpe.decode(encoded, vocabulary), [make_expected_row(*row) for row in rows]
    )


def test_encode_and_decode_share_one_python_worker(spark, vocabulary, tokenizer):
    def make_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    digests = with_digests(
        bpe.encode(make_documents_df(spark, make_edge_case_rows()), vocabulary, 300),
        vocabulary,
    )
    post_join_plan = get_query_plan(digests).partition("Join")[0]
    assert len(re.findall("EvalPython|InArrow", post_join_plan)) == 1
    assert_same_rows(
        digests, [make_expected_row(*row) for row in make_edge_case_rows()]
    )


def test_decoding_arbitrary_ids_matches_tokenizer(spark, vocabulary, tokenizer):
    id_lists = [
        None,
        [],
        [50256],
        [60_000, 13],
        [127],
        [158, 222, 13],
        list(range(256)),
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "row int, ids array<int>"
    )
    expected_texts = (
        tokenizer.decode(ids or [], skip_special_tokens=False) for ids in id_lists
    )
    assert_same_rows(bpe.decode(encoded, vocabulary), enumerate(expected_texts))


def test_empty_table(spark, vocabulary):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_varint_encoding_round_trips():
    ranks = [0, 127, 128, 16_383, 16_384, 2**31 - 1, 1]
    offsets = [0, 1, 1, 6, 7]
    unpacked = bpe._from_varints(bpe._to_varints(np.array(ranks), np.array(offsets)))
    assert [part.tolist() for part in unpacked] == [ranks, offsets]


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7))) for _ in range(40_000)
    ]
    words = vocabulary.splitter.split(pa.array(texts))
    ids_by_word = vocabulary.ids(words.distinct.to_pylist())
    codes_by_text = np.split(words.codes, words.offsets[1:-1])
    concatenated_ids = [
        [token for code in codes for token in ids_by_word[code]]
        for codes in codes_by_text
    ]
    assert concatenated_ids == vocabulary.ids(texts)


def test_rejects_tokenizer_that_normalises_input():
    with pytest.raises(ValueError):
        bpe.Vocabulary.read("word_bpe_49k.json")
