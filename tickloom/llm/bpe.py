"""Byte-level BPE encoding and decoding using word and token lookup tables.

Texts are split into words and deduplicated, so each distinct word is tokenized only once. The most
frequent words use a broadcast join, which reduces a text to under two bytes per word in the
shuffle. The remaining words use a shuffle join, and their token ids are merged back by position.
Broadcast joins run on Arrow arrays, since one Spark row per word and token would be several times
more expensive.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    Words,
    chunk_texts,
    chunk_by_size,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from tickloom.llm.corpus import broadcast_model, null_to_empty
from tickloom.operators.joins import join_null_safe
from tickloom.runtime.scratch import staged, written

_MAX_COMMON_WORD_BYTES = 32
_CHUNK_BYTES = 4 << 20

# Merging token ids and decoding greatly expand their input, so both use small chunks.
_CHUNK_RANK_BYTES, _CHUNK_IDS = 1 << 17, 1 << 18

Batches = Iterator[pa.RecordBatch]


class WordSplitter:
    """Splits texts only at guaranteed token boundaries, so words can be encoded independently.

    Splits occur before the first and last character of a whitespace run, after a line feed that
    ends a run, and between an alphanumeric character and punctuation. The rules inspect single
    bytes and skip ambiguous boundaries, so they hold for any Unicode version. Punctuation used in
    special tokens never triggers a split.
    """

    _BLANK, _LINE_FEED, _VISIBLE, _ALPHANUMERIC, _SIGN, _STARTS_WORD = (
        1 << n for n in range(6)
    )

    def __init__(self, special_tokens: list[str]):
        alphanumeric = (string.ascii_letters + string.digits).encode()
        # These UTF-8 lead bytes never start a whitespace character.
        non_whitespace_lead_bytes = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
        self._kinds = np.zeros(256, np.uint8)
        for flag, byte_values in {
            self._BLANK: string.whitespace.encode(),
            self._LINE_FEED: b"\n",
            self._VISIBLE: alphanumeric + string.punctuation.encode(),
            self._ALPHANUMERIC: alphanumeric,
            self._SIGN: set(string.punctuation.encode())
            - set("".join(special_tokens).encode()),
            self._STARTS_WORD: alphanumeric + non_whitespace_lead_bytes,
        }.items():
            self._kinds[list(byte_values)] |= flag

    def split(self, texts: pa.Array) -> Words:
        data, text_offsets = _from_binary_array(texts)
        flags = np.pad(self._kinds[data], (1, 2))
        flags[text_offsets + 1] &= ~np.uint8(self._STARTS_WORD)
        before = flags[:-2]
        current = flags[1:-1]
        after = flags[2:]
        is_boundary = (
            (current & self._BLANK > 0)
            & (before & self._VISIBLE | after & self._STARTS_WORD > 0)
            | (before & self._LINE_FEED > 0) & (current & self._STARTS_WORD > 0)
            | (before & self._ALPHANUMERIC > 0) & (current & self._SIGN > 0)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        return Words(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_context_independent = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                re.fullmatch(r"(?!\w)[!-~]+", token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )
        if not is_context_independent:
            raise ValueError(
                "this tokenizer's ids for a word depend on the text around it"
            )
        self._definition = definition
        self.splitter = WordSplitter(
            [token["content"] for token in config["added_tokens"]]
        )

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``. Only the driver needs it."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, words: list[str]) -> list[list[int]]:
        # Each task has one core, so tokenizer parallelism would only cause thread contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def pieces(self) -> pa.Table:
        """Return a lookup table mapping each token ``id`` to its raw bytes in ``piece``."""
        # The file stores printable Latin-1 bytes as is and maps the rest to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(printable)), start=0x100)
        )
        config = json.loads(self._definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        pieces = added_tokens | {
            token_id: piece.translate(byte_decoder).encode("latin-1")
            for piece, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        return pa.table(
            {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, max_common_words: int = 500_000
) -> DataFrame:
    """Tokenize each document into ``doc_id, ids, packed_ids`` without adding special tokens.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, as training data loaders expect.
    Null or empty text produces no ids. Duplicate rows and rows with a null ``doc_id`` are kept,
    other columns are ignored, and empty input produces an empty result. ``max_common_words`` limits
    the number of broadcast words (at most 32 bytes each) and does not affect the result.
    """
    texts_df = docs_df.select("doc_id", null_to_empty("text").alias("text"))
    texts_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    id_field = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"
    with staged(_build_word_table(texts_df, vocabulary)) as words_df:
        common = docs_df.sparkSession.sparkContext.broadcast(
            _collect_common_words(words_df, max_common_words)
        )
        occurrences_df = texts_df.mapInArrow(
            partial(_extract_rare_occurrences, vocabulary.splitter, common),
            f"{id_field}, text_hash long, position int, word string",
        )
        rare_df = written(
            occurrences_df.join(words_df, "word")
            .groupBy(*join_keys)
            .agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
        )
    ranked_df = texts_df.mapInArrow(
        partial(_pack_ranks, vocabulary.splitter, common),
        f"{id_field}, text_hash long, ranks binary",
    )

    # Spark runs chained UDFs in one Python worker, so decoding needs no additional worker.
    @F.arrow_udf("array<int>")
    def merge_ids(ranks: pa.Array, rare_words: pa.Array) -> pa.Array:
        chunks = list(_merge_token_ids(common, ranks, rare_words))
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    @F.arrow_udf("binary")
    def pack_ids(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return _to_binary_array(
            ids.flatten().to_numpy().astype("<u4", copy=False), 4 * offsets
        )

    ids = merge_ids("ranks", "rare")
    joined_df = join_null_safe(ranked_df, rare_df, join_keys, "left")
    return joined_df.select(
        "doc_id", ids.alias("ids"), pack_ids(ids).alias("packed_ids")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Ids are looked up in a broadcast token table to avoid a shuffle. Null or empty ``ids`` produce
    an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. An existing
    ``text`` column is overwritten; all other columns are preserved.
    """
    token_table = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        vocab_ids, pieces = (
            column.combine_chunks() for column in token_table.value.columns
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = []
        for chunk in chunk_by_size(lengths, _CHUNK_IDS):
            token_bytes = pieces.take(
                pc.index_in(ids[chunk].flatten(), vocab_ids)
            ).fill_null(b"")
            pieces_by_text = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths[chunk]), token_bytes
            )
            texts.append(pc.binary_join(pieces_by_text, b""))
        return pa.chunked_array(texts, pa.binary()).combine_chunks()

    text = F.make_valid_utf8(decode_ids(F.col("ids").cast("array<int>")).cast("string"))
    return encoded_df.withColumn("text", text).drop("ids")


def _build_word_table(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids`` and log-frequency bucket, ``level``."""
    broadcast_vocab = broadcast_model(texts_df.sparkSession, vocabulary)
    splitter = vocabulary.splitter

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                words = splitter.split(batch["text"][chunk])
                yield pa.record_batch(
                    {"word": words.distinct, "n": np.bincount(words.codes)}
                )

    @F.arrow_udf("array<int>")
    def tokenize_words(words: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_vocab.value.ids(words.to_pylist()), pa.list_(pa.int32())
        )

    counts_df = texts_df.select("text").mapInArrow(count_words, "word string, n long")
    level = F.floor(8 * F.log2(F.sum("n"))).alias("level")
    return (
        counts_df.groupBy("word").agg(level).withColumn("ids", tokenize_words("word"))
    )


def _collect_common_words(words_df: DataFrame, max_words: int) -> pa.Table:
    """Collect ``word, ids`` for the most frequent short words, by descending ``level``.

    Only whole levels are included, up to a total of ``max_words`` words.
    """
    short_words_df = words_df.where(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    level_counts = sorted(
        short_words_df.groupBy("level").count().collect(), reverse=True
    )
    totals = np.cumsum([n_words for _, n_words in level_counts])
    top_levels = [
        level for (level, _), total in zip(level_counts, totals) if total <= max_words
    ]
    common = short_words_df.where(F.col("level").isin(top_levels)).toArrow()
    return common.sort_by([("level", "descending")]).select(["word", "ids"])


def _iter_ranked_words(
    splitter: WordSplitter, common: Broadcast, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield each chunk's rows, words and 1-based word ranks in ``common`` (0 if absent)."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            words = splitter.split(batch["text"][chunk])
            ranks = (
                pc.index_in(words.distinct, common.value["word"])
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            yield batch[chunk], words, ranks[words.codes]


def _extract_rare_occurrences(
    splitter: WordSplitter, common: Broadcast, batches: Batches
) -> Batches:
    for batch, words, ranks in _iter_ranked_words(splitter, common, batches):
        rare_indices = np.flatnonzero(ranks == 0)
        row_indices = np.searchsorted(words.offsets, rare_indices, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "position": (rare_indices - words.offsets[row_indices]).astype(
                    np.int32
                ),
                "word": words.distinct.take(words.codes[rare_indices]),
            }
        )


def _pack_ranks(splitter: WordSplitter, common: Broadcast, batches: Batches) -> Batches:
    for batch, words, ranks in _iter_ranked_words(splitter, common, batches):
        keys = batch.select(["doc_id", "text_hash"])
        yield keys.append_column("ranks", _to_varints(ranks, words.offsets))


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integers as LEB128 varints: 7 bits per byte, lowest first, plus a continuation bit."""
    starts = lengths_to_offsets(np.maximum(np.frexp(values)[1] + 6, 7) // 7)
    value_indices = offsets_to_run_ids(starts)
    data = (
        values[value_indices]
        >> 7 * (np.arange(len(value_indices)) - starts[value_indices])
    ).astype(np.uint8) | 0x80
    data[starts[1:] - 1] &= 0x7F
    return _to_binary_array(data, starts[offsets])


def _from_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat integer array and its row offsets."""
    data, row_offsets = _from_binary_array(packed)
    starts = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    shifts = 7 * (np.arange(len(data)) - starts[offsets_to_run_ids(starts)])
    values = np.add.reduceat((data & 0x7F) << shifts, starts[:-1])
    return values, np.searchsorted(starts, row_offsets)


def _merge_token_ids(
    common: Broadcast, ranks: pa.Array, rare_words: pa.Array
) -> Iterator[pa.Array]:
    """Merge the token ids of common and rare words in their original word order."""
    ids_by_rank = common.value["ids"].combine_chunks()
    empty_ids = pa.array([[]], ids_by_rank.type)
    for chunk in chunk_texts(ranks, _CHUNK_RANK_BYTES):
        lookup_indices, offsets = _from_varints(ranks[chunk])
        rare = rare_words[chunk].flatten()
        row_starts = offsets[pc.list_parent_indices(rare_words[chunk]).to_numpy()]
        rare_indices = row_starts + rare.field("position").to_numpy()
        lookup_indices[rare_indices] = 1 + len(ids_by_rank) + np.arange(len(rare))
        lookup = pa.concat_arrays(
            [empty_ids, ids_by_rank, rare.field("ids").cast(ids_by_rank.type)]
        )
        ids_by_word = lookup.take(lookup_indices)
        yield pa.ListArray.from_arrays(
            ids_by_word.offsets.to_numpy()[offsets], ids_by_word.flatten()
        )


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets."""
    data = np.frombuffer(b"".join(values.cast(pa.binary()).to_pylist()), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(values).to_numpy())


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
